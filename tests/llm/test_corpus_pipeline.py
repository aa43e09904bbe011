"""Stages of the corpus pipeline on small documents made up for the tests."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, component_id int"


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, sf001):
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).first().text
    prose = "the quick brown fox jumps over the lazy dog and runs away from all of them at once today"
    rows = [
        (1, prose, "en"), (2, prose, "en"), (2, prose, "en"), (3, f"Intro. {item} End.", "en"), (4, None, None), (5, "", "de"), (6, "12 34", None),
        (7, "password = made-up-value-1 is in here", "en"), (None, "no id but a text of its own", "en"), (None, prose, None),
        (8, "ein ganz anderer Satz über das Wetter", "de"), (8, "ein ganz anderer Satz über das Wetter", "de"), (9, "w " * 200_000, "de"),
    ]
    docs = spark.createDataFrame([(i, t, lang, None, None, "x", 1) for i, t, lang in rows], SCHEMA)
    for _, stage in STAGES[:-1]:
        own = stage(spark, docs, sf001)
        assert own.columns == docs.columns
        docs = own.checkpoint()
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert docs.count() == len(texts) == 5
    assert {i for i, _ in texts} == {1, 7, 8, 9, None}
    assert {t for i, t in texts if i is None} == {"no id but a text of its own"}
    assert (7, "[secret] is in here") in texts
    tokens = STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == 5
    empty = docs.limit(0)
    for _, stage in STAGES:
        assert stage(spark, empty, sf001).collect() == []


def test_the_language_model_decides_what_stays(spark, sf001):
    texts = {"en": "the weather of today and what the people of the town think about it", "de": "das Wetter von heute und was die Leute der Stadt davon halten"}
    mix = random.Random(0)
    rows = [(i, " ".join(mix.sample(texts[lang].split(), 10)), lang) for i in range(120) for lang in [["en", "de"][i % 2]]]
    docs = spark.createDataFrame([*rows, (999, "?! zz qq", None)], "doc_id bigint, text string, lang string")
    english = corpus_pipeline.keep_known_languages(spark, docs, sf001, languages=("en",))
    assert english.columns == docs.columns
    assert {r.doc_id for r in english.collect()} - {999} == {i for i, _, lang in rows if lang == "en"}
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf001).collect()} >= {i for i, *_ in rows}
    assert corpus_pipeline.keep_known_languages(spark, docs, sf001, least_score=1.01).collect() == []


def test_one_row_of_each_group_stays_whatever_its_id(spark, sf001):
    prose, other, third = ("the quick brown fox jumps over the lazy dog", "no id but a text of its own", "yet another text about the weather of today")
    rows = [(1, prose), (None, prose), (None, prose.upper()), (None, other), (None, other), (None, other.upper()), (2, third), (2, prose), (3, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, other), (1, prose), (2, third)]


def test_clean_documents_pass_the_whole_run(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, sf001)
    assert 0.5 * docs.count() < tokens.count() <= docs.select("text").distinct().count()
    assert tokens.where(F.col("n_tokens") != F.size("ids")).count() == 0

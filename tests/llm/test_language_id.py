"""Language identification on labelled documents that training leaves out."""

import os
import zlib

from pyspark.sql import functions as F

from devpulse.llm.language_id import identify_languages


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held_out = [r for r in found if r.held_out and r.lang is not None]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    words = {"aa": "abra kadabra ", "bb": "völlig übel ", "cc": "ciao cosa "}
    rows = [(i, words[lang] * (1 + i % 7), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(100, None, "aa"), (101, "", "bb"), (102, "12 + 3 = ?", "cc"), (103, "abra " * 300_000, None), (None, "cosa ciao", "cc"), (0, rows[0][1], "aa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("score", F.lit("clash"))
    found = identify_languages(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3
    assert by_id[103].lang_pred == "aa" and by_id[None].lang_pred == "cc" and not by_id[None].held_out
    assert {r.lang_pred for r in found} == {"aa", "bb", "cc", "und"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    assert identify_languages(docs).first().lang_pred == "und"
    assert identify_languages(docs.limit(0)).collect() == []

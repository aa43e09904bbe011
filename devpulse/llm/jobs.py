"""The text corpus operators applied to whole tables with production settings.

Every job takes the session and the folder that holds ``<table>.parquet`` for
each table, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import (
    contamination,
    html_text,
    language_id,
    minhash,
    pieces,
    repeats,
    secrets,
    simhash,
    token_edits,
    url_rules,
    vector_search,
)
from devpulse.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, the digest of strong spans, and all spans."""
    return secrets.scan_secrets(_read(spark, tables_dir, "documents"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    pages = html_text.extract_main_text(_read(spark, tables_dir, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the default host and path rules."""
    return url_rules.judge_urls(_read(spark, tables_dir, "pages"), url_rules.default_rules(spark))


def pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text they decode to, per document."""
    encoded = pieces.encode_pieces(_read(spark, tables_dir, "documents"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_differing",
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the labelled ones."""
    return language_id.identify_languages(_read(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_read(spark, tables_dir, "documents"))


def similar_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return minhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    embeddings = _read(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edits."""
    return contamination.find_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what remains."""
    cleaned = repeats.remove_repeats(_read(spark, tables_dir, "documents"))
    sizes = F.transform("removed", lambda run: (run["end"] - run["start"]).cast("bigint"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, size: total + size).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document as it is and cleaned up: secrets masked, white space made single spaces."""
    documents = _read(spark, tables_dir, "documents")
    masks = secrets.secret_masks(F.col("text"))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_edits.count_tokens(documents.select("doc_id", "text", masks.alias("edits")), ranks, token_edits.clean_up)

"""Clean a document corpus for training: one step after the other over whole tables.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns their tokens.  Stage results are written as Parquet tables,
so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm import contamination, jobs, language_id, pieces, secrets, simhash
from devpulse.session import new_work_dir
from devpulse.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: tuple[str, ...] | None = None, least_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose predicted language is one of ``languages`` (by default any that
    the labelled documents have) with a calibrated score of at least ``least_score``.

    Texts without letters have no language.  With nothing to learn from, only they go."""
    model = language_id.train_language_model(docs.where(~language_id.is_held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = language_id.language_predictor(docs, model)(F.col("text"))
    wanted = model.languages if languages is None else languages
    judged = docs.withColumn("_found", found)
    return judged.where(F.col("_found.lang").isin(*wanted) & (F.col("_found.score") >= least_score)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the least doc_id, and one
    without a doc_id only if the group has no other.

    Each row is judged by its own text, so rows that share a doc_id, or have none, do not
    decide for each other."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    rows = (
        simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
        .where(~F.col("stays") | (F.col("rows") > 1))
        .checkpoint()
    )
    gone, repeated = rows.where("NOT stays").select("key"), rows.where("stays").select("key")
    kept = docs.join(gone, key == gone["key"], "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, key == repeated["key"], "left_anti")
    return once.union(kept.join(repeated, key == repeated["key"], "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.where(F.size(contamination.leaked_items(F.col("text"), benchmark)) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; n_chars follows the new text."""
    masked = docs.withColumn("text", secrets.redact_secrets(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with its doc_id."""
    return pieces.encode_pieces(docs, jobs.piece_model()).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    work = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs

"""Streaming sources: the raw topic, feed pages and the stored event table.

A landed table folder is read with the file source (``pathGlobFilter`` picks
one table's files); a live topic is read with the Kafka source from the
earliest offset.  Either way the checkpoint records the read position, so a
restarted query resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from devpulse import schemas
from devpulse.session import ensure_session
from devpulse.sources.tables import table_path
from devpulse.sources.topic import is_folder


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` below ``tables_dir`` (``name.parquet``
    as a file or a folder of part files), in file order."""
    ensure_session(spark)
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return folder_stream(spark, path, name, max_files_per_trigger)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every Parquet file below ``folder`` with the schema of table ``name``
    (sub-folders are read as plain folders, never as partition columns)."""
    ensure_session(spark)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """The raw topic from Kafka, from the earliest offset, with the landed columns."""
    ensure_session(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")

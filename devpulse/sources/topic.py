"""The raw event topic: publishing messages and reading them back.

A topic is either a Kafka topic (when the Kafka connector is on the class
path) or a folder of Parquet files, one sub-folder per UTC day, holding the same
``key``/``value`` columns plus the position columns ``topic``, ``partition``,
``offset`` and ``timestamp``.  In such a folder an event's offset is its place in
the feed (poll, page, position), so publishers need no shared counter and a
message published again keeps its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse import schemas

PUBLISHED_FILES = T.StructType(
    [
        *schemas.RAW_MESSAGES.fields,
        T.StructField("poll_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


TOPIC = "feed_events"
PARTITIONS = 3


def as_messages(rows: DataFrame) -> DataFrame:
    """Messages of stamped feed events: position, ``key`` = UTF-8 bytes of event_id,
    ``value`` = UTF-8 bytes of the JSON, and the event's place in the feed.  All
    messages of an event id share a partition."""
    place = F.shiftleft(F.col("poll_id").cast("long"), 24) + F.shiftleft(F.col("page").cast("long"), 16) + F.col("pos")
    return rows.select(
        F.lit(TOPIC).alias("topic"),
        F.pmod(F.xxhash64("event_id"), F.lit(PARTITIONS)).cast("int").alias("partition"),
        place.alias("offset"),
        F.col("ingested_at").alias("timestamp"),
        F.encode(F.col("event_id"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        "poll_id",
        "page",
        "pos",
    )


def publish_events(rows: DataFrame, topic_path: str, kafka_options: dict | None = None) -> None:
    """Write one message per row, keyed by event id.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``, ...) the
    messages go to Kafka; otherwise they are appended to the topic folder.
    """
    messages = as_messages(rows)
    if kafka_options:
        messages.select("key", "value").write.format("kafka").options(**kafka_options).save()
        return
    messages.withColumn("day", F.to_date("timestamp")).write.mode("append").partitionBy("day").parquet(topic_path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic folder or file with the raw message schema."""
    return spark.read.schema(schemas.RAW_MESSAGES).parquet(path).select(*schemas.RAW_MESSAGES.fieldNames())


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The feed events published to a topic folder, with the ``day`` they were published."""
    return spark.read.schema(PUBLISHED_FILES).parquet(path).select(
        F.col("key").cast("string").alias("event_id"),
        "poll_id",
        "page",
        "pos",
        F.col("timestamp").alias("ingested_at"),
        F.col("value").cast("string").alias("value"),
        "day",
    )

"""Structured Streaming queries of the ingest path and the rollups.

Each ``start_*`` function starts a query and returns its ``StreamingQuery``;
each ``*_job(spark, tables_dir)`` streams a landed table to completion
(``availableNow``) into sinks below a fresh checkpoint folder and returns the
final sink contents.  Sinks are written per micro-batch with ``foreachBatch``
and are idempotent per batch, so a restart from the checkpoint, including
the replay of a batch whose write finished, changes nothing.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators import decode
from devpulse.operators.rollups import ROLLUPS
from devpulse.plans.ingest import actor_dimension, feed_to_topic_ingest, insert_messages
from devpulse.plans.storage import rollup_schema
from devpulse.schemas import RAW_MESSAGES
from devpulse.session import new_work_dir
from devpulse.sources.topic import path_exists
from devpulse.streaming.ledger import append_new_positions, batch_days, read_ledger
from devpulse.streaming.sources import folder_stream, table_stream


def _run(writer, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- raw topic archive -------------------------------------------------------

ARCHIVE_SCHEMA = T.StructType([*RAW_MESSAGES.fields, T.StructField("day", T.DateType())])


def start_archive_raw_stream(
    stream: DataFrame, archive_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep a day-partitioned archive of the topic, one row per message position,
    bytes unchanged."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("timestamp"))
        append_new_positions(rows, archive_path, "day")

    writer = stream.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint)


def archive_raw_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "archive")
    query = start_archive_raw_stream(
        table_stream(spark, tables_dir, "raw_messages"), f"{work}/archive", f"{work}/checkpoint", True
    )
    run_to_end(query)
    return read_ledger(spark, f"{work}/archive", ARCHIVE_SCHEMA)


def stream_raw_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as delivered by the stream: each message position once."""
    return archive_raw_stream_job(spark, tables_dir).drop("day")


# --- counts that batches bring up to date -------------------------------------


def _touched(stored: DataFrame, batch: DataFrame, slot: str, day: str) -> DataFrame | None:
    """The ``stored`` rows of the time slots that ``batch`` has rows of; None if it has none.

    The days prune folders and the range prunes files by their statistics, so the rows
    read do not grow with history."""
    slots = batch.select(slot, day).distinct().checkpoint()
    first, last = slots.agg(F.min(slot), F.max(slot)).first()
    if first is None:
        return None
    near = stored.where(F.col(day).isin(batch_days(slots, day)) & F.col(slot).between(F.lit(first), F.lit(last)))
    return near.join(slots.select(slot), slot, "left_semi")


def _latest(rows: DataFrame, slot: str) -> DataFrame:
    """The rows of each time slot that the last batch to touch it wrote."""
    newest = rows.groupBy(slot).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, [slot, "batch_id"], "left_semi").drop("batch_id")


# --- accepted / quarantined counts per hour ---------------------------------

_OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("day", T.DateType()),
    ]
)


def message_outcomes(batch: DataFrame) -> DataFrame:
    """Per message position: its hour and whether it was accepted."""
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    return decode.judge_messages(batch).select(*decode.MESSAGE_KEY, hour, "accepted", F.to_date("timestamp").alias("day"))


def hourly_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("quarantined"),
    )


def start_stream_error_counts_1h(
    stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Hourly message, accepted and quarantined counts, exact across batches.

    Each batch records its new message positions in a ledger, then recounts the hours
    it touched from there.  Read the counts with ``read_error_counts``."""
    ledger = f"{sink_path}/_messages"

    def write(batch: DataFrame, batch_id: int) -> None:
        outcomes = message_outcomes(batch).checkpoint()
        append_new_positions(outcomes, ledger, "day")
        # All hours of the batch: a replay may find its positions recorded but not yet counted.
        recorded = read_ledger(batch.sparkSession, ledger, _OUTCOME_SCHEMA)
        touched = _touched(recorded, outcomes, "hour", "day")
        if touched is not None:
            hourly_counts(touched).write.mode("overwrite").parquet(f"{sink_path}/counts/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint)


def read_error_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Hour, messages, accepted and quarantined, as the last finished batch left them."""
    return _latest(spark.read.parquet(f"{sink_path}/counts"), "hour")


def stream_error_counts_1h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "error_counts")
    query = start_stream_error_counts_1h(
        table_stream(spark, tables_dir, "raw_messages"), f"{work}/sink", f"{work}/checkpoint", True
    )
    run_to_end(query)
    return read_error_counts(spark, f"{work}/sink")


# --- topic to table ----------------------------------------------------------


def start_stream_topic_to_table(
    stream: DataFrame,
    profile_responses: DataFrame,
    geocode_responses: DataFrame,
    table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = False,
    inserted_path: str | None = None,
) -> StreamingQuery:
    """Decode, enrich and insert each micro-batch; the checkpoint commits the read
    position after the batch's write.  The lookups are built once, when the query
    starts.  With ``inserted_path`` the rows each batch inserted are also kept there."""
    dimension = actor_dimension(profile_responses, geocode_responses).checkpoint()

    def write(batch: DataFrame, batch_id: int) -> None:
        record = None if inserted_path is None else f"{inserted_path}/batch_id={batch_id}"
        insert_messages(batch, dimension, table, quarantine_table, record)

    writer = stream.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint)


def read_inserted(spark: SparkSession, inserted_path: str) -> DataFrame:
    """The rows a topic-to-table stream inserted, over all its batches."""
    from devpulse.schemas import ACTIVITY_EVENTS

    return spark.read.schema(ACTIVITY_EVENTS).parquet(inserted_path).select(*ACTIVITY_EVENTS.fieldNames())


def feed_to_table_ingest(
    pages: DataFrame,
    profile_responses: DataFrame,
    geocode_responses: DataFrame,
    topic_path: str,
    table: str,
    quarantine_table: str,
    checkpoint: str,
) -> DataFrame:
    """Publish the new events of landed feed pages to the topic folder, then insert
    what the topic holds beyond the checkpoint into the event table.

    A rerun over the same pages publishes and inserts nothing, and a run that
    stopped half-way is made good by the next one.  Returns all rows that the runs
    with this checkpoint inserted."""
    feed_to_topic_ingest(pages, topic_path)
    inserted = f"{checkpoint}_inserted"
    messages = folder_stream(pages.sparkSession, topic_path, "raw_messages")
    run_to_end(
        start_stream_topic_to_table(
            messages, profile_responses, geocode_responses, table, quarantine_table, checkpoint, True, inserted
        )
    )
    pages.sparkSession.catalog.refreshTable(table)  # the stream wrote in a session of its own
    return read_inserted(pages.sparkSession, inserted)


# --- rollups -----------------------------------------------------------------

# Bucket width, group columns and, for distinct counts, the counted column and its measure.
_ROLLUPS = {
    "event_stats_5m": ("5 minutes", ["event_type"], None, None),
    "country_stats_5m": ("5 minutes", ["country", "country_code"], "actor", "unique_actors"),
    "actor_stats_1h": ("1 hour", ["actor", "country", "company"], "repo", "repos_touched"),
}


def start_stream_rollup(
    events: DataFrame, name: str, sink_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep rollup ``name`` current, with exact distinct counts and no event too late to count.

    Each batch adds its counts per bucket, group and counted member to ``parts``, in
    folders of its own that a replay overwrites.  Then the buckets it touched, and no others,
    are added up anew from ``parts``.  A group of any size is thus spread over many rows, where a set
    in the query's state would have to fit in one; read the result with
    ``read_stream_rollup``."""
    width, keys, member, measure = _ROLLUPS[name]
    parts_path = f"{sink_path}/parts"
    members = [] if member is None else [member]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = (
            batch.groupBy(F.window("time", width).alias("w"), *{*keys, *members})
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select(F.col("w.start").alias("bucket"), *sorted({*keys, *members}), "event_count")
            .withColumns({"bucket_date": F.to_date("bucket"), "batch_id": F.lit(batch_id).cast("long")})
            .checkpoint()
        )
        parts.write.mode("overwrite").partitionBy("bucket_date", "batch_id").parquet(parts_path)
        touched = _touched(spark.read.schema(parts.schema).parquet(parts_path), parts, "bucket", "bucket_date")
        if touched is None:
            return
        totals = touched.groupBy("bucket", *{*keys, *members}).agg(F.sum("event_count").alias("event_count"))
        if member is not None:
            counted = F.count("_member").alias(measure)
            totals = (
                totals.withColumn("_member", F.col(member))
                .groupBy("bucket", *keys)
                .agg(F.sum("event_count").alias("event_count"), counted)
            )
        totals.write.mode("overwrite").parquet(f"{sink_path}/totals/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint)


def read_stream_rollup(spark: SparkSession, name: str, sink_path: str) -> DataFrame:
    """The rollup as the last finished batch left it."""
    columns = ROLLUPS[name][2]
    if not path_exists(spark, f"{sink_path}/totals"):
        return spark.createDataFrame([], rollup_schema(spark, name))
    return _latest(spark.read.parquet(f"{sink_path}/totals"), "bucket").select(*columns)


def _stream_rollup_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        work = new_work_dir(spark, f"stream_{name}")
        events = table_stream(spark, tables_dir, "activity_events")
        run_to_end(start_stream_rollup(events, name, f"{work}/sink", f"{work}/checkpoint", True))
        return read_stream_rollup(spark, name, f"{work}/sink")

    job.__name__ = f"stream_{name}_job"
    job.__doc__ = f"Stream the event table through the {name} rollup and return its final rows."
    return job


stream_event_stats_5m_job = _stream_rollup_job("event_stats_5m")
stream_country_stats_5m_job = _stream_rollup_job("country_stats_5m")
stream_actor_stats_1h_job = _stream_rollup_job("actor_stats_1h")


# --- id deduplication with a horizon ----------------------------------------

_KEPT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts_us", T.LongType()),
    ]
)
_KEPT_FILES = T.StructType([*_KEPT.fields, T.StructField("day", T.DateType())])
DEDUP_COLUMNS = ["event_id", "topic", "partition", "offset"]


def _keep_copies(horizon_us: int):
    """Walk rows sorted by (event_id, ts_us, partition, offset), one partition
    at a time, and keep a copy when no kept copy of its id lies within
    ``horizon_us`` before it.  State carries across Arrow batches, since an
    id's copies may straddle two batches."""

    def keep(batches):
        current, last = None, None
        for pdf in batches:
            ids = pdf["event_id"].to_numpy()
            ts = pdf["ts_us"].to_numpy()
            prior = pdf["last_kept_us"].to_numpy()
            mask = []
            for i in range(len(pdf)):
                if ids[i] != current:
                    current = ids[i]
                    last = None if pd.isna(prior[i]) else int(prior[i])
                if last is None or ts[i] > last + horizon_us:
                    mask.append(True)
                    last = int(ts[i])
                else:
                    mask.append(False)
            yield pdf[mask][["event_id", "topic", "partition", "offset", "ts_us"]]

    return keep


def dedup_batch(batch: DataFrame, kept_path: str, horizon: dt.timedelta) -> DataFrame:
    """The copies of one micro-batch to keep, given the copies kept so far.

    Only kept copies within ``horizon`` before the batch's earliest message
    are read back, so the state a batch consults is bounded by the horizon.
    Positions already kept (a replayed batch) are skipped.  No message is
    dropped for being late: a new id is always kept.
    """
    spark = batch.sparkSession
    horizon_us = int(horizon.total_seconds() * 1_000_000)
    decoded = decode.decode_events(batch).where(F.col("id").isNotNull() & (F.col("id") != ""))
    rows = decoded.select(
        F.col("id").alias("event_id"), "topic", "partition", "offset", F.unix_micros("timestamp").alias("ts_us")
    ).checkpoint()
    earliest = rows.agg(F.min("ts_us")).first()[0]
    if earliest is None:
        return rows.limit(0)
    last = rows.select("event_id").distinct().withColumn("last_kept_us", F.lit(None).cast("long"))
    if path_exists(spark, kept_path):
        since = earliest - horizon_us
        kept = spark.read.schema(_KEPT_FILES).parquet(kept_path)
        recent = kept.where((F.col("day") >= F.to_date(F.timestamp_micros(F.lit(since)))) & (F.col("ts_us") >= since))
        rows = rows.join(recent.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
        last = recent.groupBy("event_id").agg(F.max("ts_us").alias("last_kept_us"))
    with_last = (
        rows.join(last, "event_id", "left")
        .repartition("event_id")
        .sortWithinPartitions("event_id", "ts_us", "partition", "offset")
    )
    return with_last.mapInPandas(_keep_copies(horizon_us), _KEPT)


def start_stream_dedup_events(
    messages: DataFrame,
    kept_path: str,
    checkpoint: str,
    horizon: dt.timedelta = dt.timedelta(hours=1),
    available_now: bool = False,
) -> StreamingQuery:
    """Drop repeated event ids from the raw topic with a horizon of message
    time; the kept copies folder is the deduplication state."""

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = dedup_batch(batch, kept_path, horizon).withColumn("day", F.to_date(F.timestamp_micros("ts_us")))
        kept.write.mode("append").partitionBy("day").parquet(kept_path)

    writer = messages.writeStream.foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _run(writer, checkpoint)


def stream_dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_dedup")
    run_to_end(
        start_stream_dedup_events(
            table_stream(spark, tables_dir, "raw_messages"),
            f"{work}/kept",
            f"{work}/checkpoint",
            available_now=True,
        )
    )
    return spark.read.schema(_KEPT).parquet(f"{work}/kept").select(*DEDUP_COLUMNS)

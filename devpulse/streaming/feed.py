"""Streaming feed ingest: landed feed pages to the raw topic, continuously.

Per micro-batch (pages arrive in fetch order):

1. pages already in the page ledger are skipped (a replayed batch);
2. the batch's pages are judged with the earlier pages of their polls from
   the ledger, so a poll still stops at its first failed page.  The pages of a
   poll arrive within ``POLL_SPAN``; older days of the ledger are not read;
3. events of counted pages without an id are dropped; each id is published
   at its first arrival and again only when a copy arrives more than the
   horizon after its last publication.  The last publications are read from
   the topic folder itself, only as far back as the horizon, so the state a
   batch consults is bounded by the horizon;
4. messages are published first and the pages recorded in the ledger last,
   so a stop between the two replays the batch without publishing twice.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators.feed import filter_missing_id, iso_stamp, stamped_json
from devpulse.schemas import FEED_PAGES
from devpulse.session import new_work_dir
from devpulse.sources.feed import scan_event_pages
from devpulse.sources.topic import path_exists, publish_events, read_published
from devpulse.streaming.sources import table_stream

PUBLISHED = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
_CANDIDATE = T.StructType(
    [*PUBLISHED.fields, T.StructField("ts_us", T.LongType()), T.StructField("last_us", T.LongType())]
)
_ORDER = ["event_id", "poll_id", "page", "pos"]
POLL_SPAN = dt.timedelta(days=1)
_LEDGER = T.StructType([*FEED_PAGES.fields, T.StructField("day", T.DateType())])


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def _since(micros: int) -> Column:
    """Whether a row's day reaches ``micros`` (microseconds since 1970); prunes partitions."""
    return F.col("day") >= F.lit((dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).date())


def _publish_chain(horizon_us: int):
    """Over rows sorted by (event_id, poll_id, page, pos): publish a copy when
    the id's last publication is more than ``horizon_us`` before it."""

    def walk(batches):
        current, last = None, None
        for pdf in batches:
            ids = pdf["event_id"].to_numpy()
            ts = pdf["ts_us"].to_numpy()
            prior = pdf["last_us"].to_numpy()
            keep = []
            for i in range(len(pdf)):
                if ids[i] != current:
                    current = ids[i]
                    last = None if pd.isna(prior[i]) else int(prior[i])
                publish = last is None or ts[i] > last + horizon_us
                keep.append(publish)
                if publish:
                    last = int(ts[i])
            yield pdf[keep][[f.name for f in PUBLISHED.fields]]

    return walk


def publish_batch(pages: DataFrame, topic_path: str, ledger_path: str, horizon: dt.timedelta) -> DataFrame:
    """Publish the new events of one batch of pages; returns what was published."""
    spark = pages.sparkSession
    horizon_us = _micros(horizon)
    batch = pages.select(*FEED_PAGES.fieldNames()).distinct().checkpoint()
    earliest = batch.agg(F.min(F.unix_micros("fetched_at"))).first()[0]
    if earliest is not None and path_exists(spark, ledger_path):
        ledger = spark.read.schema(_LEDGER).parquet(ledger_path)
        seen = ledger.where(_since(earliest - _micros(POLL_SPAN))).drop("day")
        polls = batch.select("poll_id").distinct()
        earlier = seen.join(polls, "poll_id", "left_semi")
        batch = batch.join(earlier.select("poll_id", "page"), ["poll_id", "page"], "left_anti").checkpoint()
        context = batch.unionByName(earlier)
    else:
        context = batch
    counted = scan_event_pages(context).join(batch.select("poll_id", "page"), ["poll_id", "page"], "left_semi")
    events = filter_missing_id(counted).select(
        "event_id",
        "poll_id",
        "page",
        "pos",
        F.col("fetched_at").alias("ingested_at"),
        stamped_json(F.col("event"), iso_stamp(F.col("fetched_at"))).alias("value"),
    )
    if earliest is not None and path_exists(spark, topic_path):
        since = earliest - horizon_us
        recent = read_published(spark, topic_path).where(_since(since) & (F.unix_micros("ingested_at") >= since))
        events = events.join(recent.select("poll_id", "page", "pos"), ["poll_id", "page", "pos"], "left_anti")
        last = recent.groupBy("event_id").agg(F.max(F.unix_micros("ingested_at")).alias("last_us"))
        events = events.join(last, "event_id", "left")
    else:
        events = events.withColumn("last_us", F.lit(None).cast("long"))
    ordered = (
        events.withColumn("ts_us", F.unix_micros("ingested_at"))
        .select(*[f.name for f in _CANDIDATE.fields])
        .repartition("event_id")
        .sortWithinPartitions(*_ORDER)
    )
    published = ordered.mapInPandas(_publish_chain(horizon_us), PUBLISHED).checkpoint()
    publish_events(published, topic_path)
    batch.withColumn("day", F.to_date("fetched_at")).write.mode("append").partitionBy("day").parquet(ledger_path)
    return published


def start_stream_feed_to_topic(
    pages: DataFrame,
    topic_path: str,
    checkpoint: str,
    horizon: dt.timedelta = dt.timedelta(hours=1),
    available_now: bool = False,
) -> StreamingQuery:
    ledger = f"{checkpoint}_pages"

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, topic_path, ledger, horizon)

    writer = pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_feed_to_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from devpulse.streaming.queries import run_to_end

    work = new_work_dir(spark, "stream_feed")
    query = start_stream_feed_to_topic(
        table_stream(spark, tables_dir, "feed_pages"), f"{work}/topic", f"{work}/checkpoint", available_now=True
    )
    run_to_end(query)
    return read_published(spark, f"{work}/topic").drop("day")

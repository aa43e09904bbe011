"""Jobs that write tables: the day-partitioned event table, lookups, the raw
topic, refreshed rollups and the catalog of views.

Every job writes below a fresh folder of the session's checkpoint root (or a
folder the caller names), and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.operators import rollups, views
from devpulse.plans.dashboards import latest_time
from devpulse.plans.event_table import create_store, write_events_by_day
from devpulse.schemas import ACTIVITY_EVENTS
from devpulse.plans.ingest import feed_to_topic_ingest, new_feed_events
from devpulse.session import ensure_session, new_work_dir
from devpulse.sources import tables
from devpulse.sources.topic import path_exists, publish_events


def new_store(spark: SparkSession, job: str) -> str:
    """A fresh database for one run of ``job`` below the checkpoint root."""
    name = f"devpulse_{job}_{uuid.uuid4().hex[:12]}"
    return create_store(spark, name, new_work_dir(spark, job))


def write_events_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the event table in one partition per UTC day and read it back."""
    store = new_store(spark, "events")
    return write_events_by_day(tables.activity_events(spark, tables_dir), f"{store}.events")


def publish_events_job(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Publish each deduplicated, stamped feed event to a topic folder."""
    ensure_session(spark)
    topic_path = topic_path or f"{new_work_dir(spark, 'topic')}/raw"
    messages = new_feed_events(tables.feed_pages(spark, tables_dir)).checkpoint()
    publish_events(messages, topic_path)
    return spark.read.parquet(topic_path).select("poll_id", "page", "pos", "key", "value")


def feed_to_topic_ingest_job(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    ensure_session(spark)
    topic_path = topic_path or f"{new_work_dir(spark, 'topic')}/raw"
    return feed_to_topic_ingest(tables.feed_pages(spark, tables_dir), topic_path)


# --- rollups ---------------------------------------------------------------


def rollup_schema(spark: SparkSession, name: str):
    rollup, _, columns = rollups.ROLLUPS[name]
    return rollup(spark.createDataFrame([], ACTIVITY_EVENTS)).select(*columns).schema


def read_rollup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The stored rollup (empty before its first refresh)."""
    schema = rollup_schema(spark, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("bucket_date", T.DateType())])
    return spark.read.schema(stored).parquet(path).select(*schema.fieldNames())


def refresh_rollup(
    spark: SparkSession, name: str, events: DataFrame, as_of: dt.datetime, path: str
) -> DataFrame:
    """Materialise rollup ``name`` for the buckets wholly inside its refresh
    range at ``as_of``, replacing those buckets in the stored rollup and
    leaving every other bucket alone.

    The stored rollup is partitioned by the UTC day of its bucket; only the
    days the range touches are rewritten (dynamic partition overwrite), after
    the merged rows are staged.
    """
    ensure_session(spark)
    refreshed = rollups.refreshed_buckets(name, events, as_of)
    first, last = rollups.refresh_window(rollups.ROLLUPS[name][1], as_of)
    days = [first.date() + dt.timedelta(days=i) for i in range((last.date() - first.date()).days + 1)]
    stored = read_rollup(spark, name, path)
    touched = stored.where(F.to_date("bucket").isin(days))
    merged = rollups.merge_refresh(touched, refreshed, name, as_of)
    staged = merged.withColumn("bucket_date", F.to_date("bucket")).checkpoint()
    staged.write.mode("overwrite").partitionBy("bucket_date").parquet(path)
    return read_rollup(spark, name, path)


def _refresh_job(name: str):
    def job(spark: SparkSession, tables_dir: str, as_of=None, path: str | None = None) -> DataFrame:
        events = tables.activity_events(spark, tables_dir)
        as_of = latest_time(events) if as_of is None else as_of
        path = path or f"{new_work_dir(spark, name)}/{name}"
        return refresh_rollup(spark, name, events, as_of, path)

    job.__name__ = f"refresh_{name}_job"
    job.__doc__ = f"Refresh the stored {name} rollup at ``as_of`` (default: newest event time)."
    return job


refresh_event_stats_5m_job = _refresh_job("event_stats_5m")
refresh_country_stats_5m_job = _refresh_job("country_stats_5m")
refresh_actor_stats_1h_job = _refresh_job("actor_stats_1h")


# Columns that count; the others name a rollup's row.
_MEASURES = {"event_count", "unique_actors", "repos_touched"}


def store_rollup(events: DataFrame, name: str, table: str) -> None:
    """Store rollup ``name`` over all ``events`` in a catalog table, one partition per UTC day."""
    rollup, _, columns = rollups.ROLLUPS[name]
    rows = rollup(events).select(*columns, F.to_date("bucket").alias("bucket_date"))
    rows.hint("rebalance", "bucket_date").write.mode("overwrite").partitionBy("bucket_date").saveAsTable(table)


def repair_rollup(spark: SparkSession, name: str, events: DataFrame, table: str, days: list[dt.date] | None = None) -> DataFrame:
    """Bring a stored rollup back in line with the event table, and return what changed: per
    bucket, the number of rows added, removed or changed, and its events before and after.

    Late events, removed replays and completed countries change buckets that the scheduled
    refresh no longer reaches.  Each stored row is compared with its new counts; only days
    with a changed bucket are rewritten, and their other buckets keep their stored rows.
    ``days`` limits the comparison where the changed days are known."""
    ensure_session(spark)
    rollup, _, columns = rollups.ROLLUPS[name]
    keys, measures = [c for c in columns if c not in _MEASURES], [c for c in columns if c in _MEASURES]
    stored = spark.table(table)
    if days is not None:
        stored, events = stored.where(F.col("bucket_date").isin(days)), events.where(F.col("event_date").isin(days))

    def sided(rows: DataFrame, side: str, other: str) -> DataFrame:
        own = F.struct(*measures)
        return rows.select(*keys, own.alias(side), F.when(F.lit(False), own).alias(other)).select(*keys, "before", "after")

    both = sided(stored, "before", "after").union(sided(rollup(events), "after", "before"))
    rows = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after")).checkpoint()
    counts = {f"events_{side}": F.coalesce(F.sum(f"{side}.event_count"), F.lit(0)) for side in ("before", "after")}
    changes = (
        rows.groupBy("bucket")
        .agg(F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("changed_groups"), *[c.alias(n) for n, c in counts.items()])
        .where("changed_groups > 0")
        .select(F.lit(name).alias("rollup"), "bucket", "changed_groups", "events_before", "events_after")
        .checkpoint()
    )
    touched = [row.day for row in changes.select(F.to_date("bucket").alias("day")).distinct().collect()]
    day = F.to_date("bucket")
    # In unchanged buckets both sides are equal.
    kept = rows.where(F.col("after").isNotNull() & day.isin(touched)).select(*keys, "after.*").select(*columns, day.alias("bucket_date")).checkpoint()
    filled = {row.bucket_date for row in kept.select("bucket_date").distinct().collect()}
    if filled:
        kept.hint("rebalance", "bucket_date").write.mode("overwrite").insertInto(table)
    for gone in set(touched) - filled:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (bucket_date = DATE'{gone}')")
    return changes


# --- catalog ---------------------------------------------------------------

VIEW_NAMES = [
    "events",
    "event_stats_5m",
    "country_stats_5m",
    "actor_stats_1h",
    "v_event_rate_1m",
    "v_top_countries_24h",
    "v_top_repos_24h",
    "v_recent_events",
]


def register_views(
    spark: SparkSession, events: DataFrame, as_of: dt.datetime | None = None, prefix: str = ""
) -> list[str]:
    """Register the event table, its three rollups and the four dashboard
    views as temporary views for ad-hoc SQL; returns the view names.

    The trailing views end at the time of each query, or at ``as_of`` when it is given."""
    frames = {
        "events": events,
        "event_stats_5m": rollups.event_stats_5m(events),
        "country_stats_5m": rollups.country_stats_5m(events),
        "actor_stats_1h": rollups.actor_stats_1h(events),
        "v_event_rate_1m": views.event_rate_1m(events, as_of),
        "v_top_countries_24h": views.top_countries_24h(events, as_of),
        "v_top_repos_24h": views.top_repos_24h(events, as_of),
        "v_recent_events": views.recent_events(events),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in VIEW_NAMES]


def register_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the views and report each one's row count (name, rows)."""
    events = tables.activity_events(spark, tables_dir)
    names = register_views(spark, events, latest_time(events))
    counts = [spark.sql(f"SELECT '{n}' AS name, count(*) AS rows FROM {n}") for n in names]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out

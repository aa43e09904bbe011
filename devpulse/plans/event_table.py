"""The stored event table: a managed Parquet table in the catalog, one partition per UTC day.

The table lives in a database whose location the caller names (a shared
folder), so the catalog owns its files: dropping a day drops its files, and
dynamic partition overwrite replaces exactly the days written.

Writes are clustered by day with a ``rebalance`` hint (AQE splits a hot day
into several files and merges small ones) and sorted by time within each
file, so Parquet min/max statistics prune time filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.time import utc_instant
from devpulse.schemas import ACTIVITY_EVENTS, EVENT_COLUMNS
from devpulse.session import ensure_session
from devpulse.sources.topic import path_exists

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def create_store(spark: SparkSession, database: str, location: str) -> str:
    """Create (if needed) the database that holds event tables at ``location``."""
    ensure_session(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def as_stored(events: DataFrame, *others: Column) -> DataFrame:
    """The table's columns and types, then ``others``; ``event_date`` is the UTC day of ``time``."""
    cols = []
    for field in ACTIVITY_EVENTS.fields:
        if field.name == "event_date":
            cols.append(F.to_date(F.col("time")).alias("event_date"))
        elif field.name in events.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return events.select(*cols, *others)


def _clustered(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "event_date").sortWithinPartitions("event_date", "time")


def write_events_by_day(events: DataFrame, table: str) -> DataFrame:
    """(Re)create ``table`` from ``events``, one partition per UTC day; returns the table."""
    spark = ensure_session(events.sparkSession)
    (
        _clustered(as_stored(events))
        .write.format("parquet")
        .option("compression", "zstd")
        .mode("overwrite")
        .partitionBy("event_date")
        .saveAsTable(table)
    )
    return read_events(spark, table)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*EVENT_COLUMNS)


def days_of(rows: DataFrame) -> list[dt.date]:
    """The distinct days of ``rows`` (at most one per calendar day, so small)."""
    return sorted(r["event_date"] for r in rows.select("event_date").distinct().collect())


def append_new_events(batch: DataFrame, table: str, record_path: str | None = None) -> DataFrame:
    """Insert batch rows whose (time, event_id) the table lacks; first write wins.

    Among batch rows sharing a key the first by (timestamp, partition, offset)
    is kept when those columns are present.  Only the batch's days of the table
    are read and written, so a replayed batch inserts nothing and touches no
    other day.  Returns the inserted rows.

    With ``record_path`` they are written there before they are inserted.  A
    complete record stays as it is, so it survives a stop between the two writes
    and the replay that follows.
    """
    spark = ensure_session(batch.sparkSession)
    order = [F.col(c) for c in ARRIVAL_ORDER if c in batch.columns]
    staged = as_stored(batch, (F.struct(*order) if order else F.lit(0)).alias("arrival")).checkpoint()
    days = days_of(staged)
    existing = spark.table(table).where(F.col("event_date").isin(days)).select("time", "event_id").dropna()
    # Stored keys meet the batch in the step that looks for copies, so its rows are shuffled once.
    keyed = staged.select("time", "event_id", F.struct(*EVENT_COLUMNS).alias("row"), "arrival", F.lit(False).alias("stored"))
    held = existing.select("time", "event_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in keyed.schema[2:4]], F.lit(True).alias("stored"))
    first = keyed.union(held).groupBy("time", "event_id").agg(F.min_by("row", "arrival").alias("row"), F.max("stored").alias("stored"))
    inserted = _clustered(first.where(~F.col("stored")).select("row.*")).checkpoint()
    if record_path is not None and not path_exists(spark, f"{record_path}/_SUCCESS"):
        inserted.write.mode("overwrite").parquet(record_path)
    inserted.write.format("parquet").mode("append").insertInto(table)
    return inserted


def replace_days(rows: DataFrame, table: str) -> None:
    """Replace the days present in ``rows``, clustered by day (dynamic partition overwrite).
    ``rows`` must be staged, not read from the table as they are written."""
    _overwrite_days(_clustered(rows), table)


def _overwrite_days(rows: DataFrame, table: str) -> None:
    """Replace the days present in ``rows`` (dynamic partition overwrite)."""
    rows.select(*EVENT_COLUMNS).write.mode("overwrite").insertInto(table)


def compact_old_days(
    spark: SparkSession,
    table: str,
    as_of: dt.datetime,
    older_than: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Rewrite days before ``as_of - older_than`` clustered by event type and
    country code, newest first.  Rows are unchanged.  The rewrite is staged
    (checkpointed) before it replaces its source days; returns the table.

    Each day is rewritten once: the table property ``compacted_before`` holds the
    first day not done yet.  Rows added to a finished day later stay in files of
    their own; unset the property to rewrite all old days again."""
    ensure_session(spark)
    cutoff = (utc_instant(as_of) - older_than).date()
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    old = spark.table(table).where(F.col("event_date") < F.lit(cutoff))
    if "compacted_before" in properties:
        done = dt.date.fromisoformat(properties["compacted_before"])
        if done >= cutoff:
            return read_events(spark, table)
        old = old.where(F.col("event_date") >= F.lit(done))
    order = [F.col("event_date"), F.col("event_type"), F.col("country_code"), F.col("time").desc()]
    staged = old.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    _overwrite_days(staged, table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('compacted_before' = '{cutoff}')")
    return read_events(spark, table)


def apply_retention(
    spark: SparkSession,
    table: str,
    as_of: dt.datetime,
    keep: dt.timedelta = dt.timedelta(days=90),
) -> DataFrame:
    """Drop the days wholly before ``as_of - keep`` (partitions and files);
    the day holding the cutoff stays whole.  Returns the kept table."""
    ensure_session(spark)
    cutoff = (utc_instant(as_of) - keep).date()
    partitions = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = sorted(
        p.split("=", 1)[1] for p in partitions if dt.date.fromisoformat(p.split("=", 1)[1]) < cutoff
    )
    if expired:
        specs = ", ".join(f"PARTITION (event_date = DATE'{day}')" for day in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    return read_events(spark, table)


def remove_replayed_events(spark: SparkSession, table: str) -> DataFrame:
    """Keep the earliest row of every event id, and return the table.

    An event without a usable time of its own is stored at its arrival time, so a replay
    stores it again later.  Only the days that lose rows are rewritten."""
    ensure_session(spark)
    stored = spark.table(table)
    first = stored.groupBy("event_id").agg(F.min("time").alias("first"), F.count(F.lit(1)).alias("rows"))
    repeated = first.where(F.col("rows") > 1).select("event_id", "first").checkpoint()
    late = stored.join(repeated, "event_id").where(F.col("time") > F.col("first")).select("event_date", "time", "event_id").checkpoint()
    days = sorted(row[0] for row in late.select("event_date").distinct().collect())
    touched = stored.where(F.col("event_date").isin(days))
    staged = _clustered(touched.join(late.select("time", "event_id"), ["time", "event_id"], "left_anti")).checkpoint()
    kept_days = {row[0] for row in staged.select("event_date").distinct().collect()}
    if kept_days:
        _overwrite_days(staged, table)
    for day in days:
        if day not in kept_days:  # every row of the day was a replay
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{day}')")
    return read_events(spark, table)


def reprocess_stored_payloads(spark: SparkSession, table: str) -> DataFrame:
    """Recompute ``detail`` from the stored type and payload; rewrite only the
    days where it changes.  Returns (time, event_id, detail) for every row."""
    from devpulse.functions.detail import event_detail

    ensure_session(spark)
    events = read_events(spark, table)
    fresh = events.withColumn("new_detail", event_detail(F.col("event_type"), F.col("payload")))
    changed_days = days_of(fresh.where(~F.col("detail").eqNullSafe(F.col("new_detail"))))
    if changed_days:
        rewrite = (
            fresh.where(F.col("event_date").isin(changed_days))
            .withColumn("detail", F.col("new_detail"))
            .drop("new_detail")
        )
        _overwrite_days(_clustered(rewrite).checkpoint(), table)
    return read_events(spark, table).select("time", "event_id", "detail")

"""Counters of the ingest path: per-poll publishing, run totals, ingestion lag
and redelivery in the raw topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.text import location_key
from devpulse.functions.time import parse_iso_instant
from devpulse.operators.decode import MESSAGE_KEY

RUNNING_TOTAL_BLOCK = 1 << 16


def running_total(
    df: DataFrame, order: str, value: str, out: str, block: int = RUNNING_TOTAL_BLOCK
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows with ``order`` at most this row's.

    A two-level prefix sum, so no single task sees all rows: rows are summed
    within blocks of ``block`` consecutive order values (one window partition
    per block), block totals are summed in block order (one row per block),
    and each row adds the total of the blocks before its own.
    """
    block_id = F.floor(F.col(order) / F.lit(block))
    with_block = df.withColumn("_block", block_id)
    within = Window.partitionBy("_block").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    totals = with_block.groupBy("_block").agg(F.sum(value).alias("_block_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_block", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        with_block.withColumn("_within", F.sum(value).over(within))
        .join(offsets, "_block")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_block", "_within", "_offset")
    )


def poll_stats(pages: DataFrame, published: DataFrame) -> DataFrame:
    """Per poll of the feed (failed polls included): new events published and
    the running total sent up to and including it."""
    polls = pages.select("poll_id").distinct()
    counts = published.groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_events"))
    per_poll = polls.join(counts, "poll_id", "left").select(
        "poll_id", F.coalesce(F.col("new_events"), F.lit(0)).cast("bigint").alias("new_events")
    )
    return running_total(per_poll, "poll_id", "new_events", "sent_total").select(
        "poll_id", "new_events", "sent_total"
    )


def ingest_run_stats(accepted: DataFrame, quarantined: DataFrame, profile_lookup: DataFrame) -> DataFrame:
    """One row: processed, errors, users_cached, geocodes_cached.

    One aggregate over the tagged union of the three inputs, so each counter
    is a partial aggregate and no join of scalars is needed.
    """
    actors = accepted.select(F.lit("accepted").alias("kind"), F.col("actor").alias("value"))
    errors = quarantined.select(*MESSAGE_KEY).distinct().select(
        F.lit("error").alias("kind"), F.lit(None).cast("string").alias("value")
    )
    seen = accepted.select(F.col("actor").alias("login")).distinct()
    keys = (
        profile_lookup.join(seen, "login", "left_semi")
        .select(F.lit("geo").alias("kind"), location_key(F.col("location")).alias("value"))
    )
    tagged = actors.unionByName(errors).unionByName(keys)
    kind = F.col("kind")
    return tagged.agg(
        F.count_if(kind == "accepted").alias("processed"),
        F.count_if(kind == "error").alias("errors"),
        F.countDistinct(F.when(kind == "accepted", F.col("value"))).alias("users_cached"),
        F.countDistinct(F.when(kind == "geo", F.col("value"))).alias("geocodes_cached"),
    )


def lag_rows(accepted_with_stamp: DataFrame) -> DataFrame:
    """Accepted events whose ingestion stamp reads as ISO 8601 with an offset:
    day (UTC date of the stamp) and lag_s (stamp minus event time, seconds)."""
    ingested = parse_iso_instant(F.col("ingested_at"))
    lag = (F.unix_micros(F.col("_ing")) - F.unix_micros(F.col("time"))) / F.lit(1_000_000.0)
    return (
        accepted_with_stamp.withColumn("_ing", ingested)
        .where(F.col("_ing").isNotNull())
        .select(F.to_date(F.col("_ing")).alias("day"), lag.alias("lag_s"))
    )


def ingest_lag_by_day(lags: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per day: events, events later than ``late_after_s``, max and min lag."""
    return lags.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late_events"),
        F.max("lag_s").alias("max_lag_s"),
        F.min("lag_s").alias("min_lag_s"),
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: events and approximate p50, p90, p99 lag (rank error <= n/accuracy)."""
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("day").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "day",
        "events",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p90_s"),
        F.col("q")[2].cast("double").alias("p99_s"),
    )


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def redelivery_report(raw: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct keys, messages redelivered
    unchanged (same key and value bytes as an earlier offset) and messages
    republishing a key with a value unlike every earlier one.

    Values are compared by SHA-256 digest, so no message body moves
    through a shuffle.
    """
    digest = F.sha2(F.col("value"), 256).alias("digest")
    msgs = raw.select("topic", "partition", "offset", "key", digest).distinct()
    per_partition = msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct(F.when(_nonempty(F.col("key")), F.col("key"))).alias("distinct_keys"),
    )
    keyed = msgs.where(_nonempty(F.col("key")))
    versions = keyed.groupBy("topic", "partition", "key", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset")
    )
    per_key = Window.partitionBy("topic", "partition", "key")
    counted = versions.withColumn("key_first", F.min("first_offset").over(per_key)).groupBy(
        "topic", "partition"
    ).agg(
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count_if(F.col("first_offset") > F.col("key_first")).alias("republished"),
    )
    return per_partition.join(counted, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "messages",
        "distinct_keys",
        F.coalesce(F.col("redelivered"), F.lit(0)).cast("bigint").alias("redelivered"),
        F.coalesce(F.col("republished"), F.lit(0)).cast("bigint").alias("republished"),
    )


# Expected-result SQL (DuckDB) over a view named raw_messages.
REDELIVERY_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM raw_messages),
keyed AS (SELECT * FROM msgs WHERE key IS NOT NULL AND octet_length(key) > 0),
versions AS (
  SELECT topic, "partition", key, value, count(*) AS copies, min("offset") AS first_offset
  FROM keyed GROUP BY ALL
),
marked AS (
  SELECT *, min(first_offset) OVER (PARTITION BY topic, "partition", key) AS key_first FROM versions
),
counted AS (
  SELECT topic, "partition", sum(copies - 1)::BIGINT AS redelivered,
         count(*) FILTER (WHERE first_offset > key_first)::BIGINT AS republished
  FROM marked GROUP BY ALL
)
SELECT p.topic, p."partition", p.messages, p.distinct_keys,
       coalesce(c.redelivered, 0)::BIGINT AS redelivered, coalesce(c.republished, 0)::BIGINT AS republished
FROM (
  SELECT topic, "partition", count(*)::BIGINT AS messages,
         count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND octet_length(key) > 0)::BIGINT AS distinct_keys
  FROM msgs GROUP BY ALL
) p LEFT JOIN counted c USING (topic, "partition")
"""

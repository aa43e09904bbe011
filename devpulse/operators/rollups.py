"""Time-bucketed rollups of the event table and their scheduled refresh.

Buckets are half-open and aligned to the UTC epoch.  Counts are partial
aggregates before the shuffle; exact distinct counts are planned by Catalyst
as a (group, value) aggregate followed by a count per group, so a hot group is
spread over many tasks before it is counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.time import time_bucket, utc_instant

EVENT_STATS_COLUMNS = ["bucket", "event_type", "event_count"]
COUNTRY_STATS_COLUMNS = ["bucket", "country", "country_code", "event_count", "unique_actors"]
ACTOR_STATS_COLUMNS = [
    "bucket",
    "actor",
    "country",
    "company",
    "event_count",
    "repos_touched",
]


def event_stats_5m(events: DataFrame) -> DataFrame:
    """Events per 5-minute bucket and event type."""
    return (
        events.groupBy(time_bucket(300, F.col("time")).alias("bucket"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def country_stats_5m(events: DataFrame) -> DataFrame:
    """Events and exact distinct actors per 5-minute bucket and country (NULL kept)."""
    return events.groupBy(
        time_bucket(300, F.col("time")).alias("bucket"), "country", "country_code"
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("actor").alias("unique_actors"),
    )


def actor_stats_1h(events: DataFrame) -> DataFrame:
    """Events and exact distinct repos per hour, actor, country and company."""
    return events.groupBy(
        time_bucket(3600, F.col("time")).alias("bucket"), "actor", "country", "company"
    ).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("repo").alias("repos_touched"),
    )


@dataclass(frozen=True)
class RefreshPolicy:
    """A rollup's refresh range ``[as_of - start_offset, as_of - end_offset)``."""

    bucket_seconds: int
    start_offset: dt.timedelta
    end_offset: dt.timedelta


EVENT_STATS_POLICY = RefreshPolicy(300, dt.timedelta(hours=1), dt.timedelta(minutes=5))
COUNTRY_STATS_POLICY = RefreshPolicy(300, dt.timedelta(hours=1), dt.timedelta(minutes=5))
ACTOR_STATS_POLICY = RefreshPolicy(3600, dt.timedelta(hours=3), dt.timedelta(hours=1))

ROLLUPS = {
    "event_stats_5m": (event_stats_5m, EVENT_STATS_POLICY, EVENT_STATS_COLUMNS),
    "country_stats_5m": (country_stats_5m, COUNTRY_STATS_POLICY, COUNTRY_STATS_COLUMNS),
    "actor_stats_1h": (actor_stats_1h, ACTOR_STATS_POLICY, ACTOR_STATS_COLUMNS),
}


def refresh_window(policy: RefreshPolicy, as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The range of bucket starts a refresh at ``as_of`` materialises.

    A bucket is refreshed when it lies wholly inside the range: its start is at
    or after the range start and its end at or before the range end.
    """
    as_of = utc_instant(as_of)
    start = as_of - policy.start_offset
    end = as_of - policy.end_offset
    return start, end - dt.timedelta(seconds=policy.bucket_seconds)


def refreshed_buckets(name: str, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The rows of rollup ``name`` whose whole bucket lies in its refresh range.

    Only the events of the range are read: the time filter (and the day filter
    it implies) reach the scan.
    """
    rollup, policy, columns = ROLLUPS[name]
    first, last = refresh_window(policy, as_of)
    lo = first - dt.timedelta(seconds=policy.bucket_seconds)
    hi = last + dt.timedelta(seconds=policy.bucket_seconds)
    near = events.where(
        (F.col("time") >= F.lit(lo))
        & (F.col("time") < F.lit(hi))
        & (F.col("event_date") >= F.lit(lo.date()))
        & (F.col("event_date") <= F.lit(hi.date()))
    )
    rows = rollup(near)
    bucket = F.col("bucket")
    return rows.where((bucket >= F.lit(first)) & (bucket <= F.lit(last))).select(*columns)


def merge_refresh(stored: DataFrame, refreshed: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """The stored rollup with the refresh range replaced by ``refreshed``."""
    _, policy, columns = ROLLUPS[name]
    first, last = refresh_window(policy, as_of)
    bucket = F.col("bucket")
    outside = stored.where(~((bucket >= F.lit(first)) & (bucket <= F.lit(last))))
    return outside.select(*columns).unionByName(refreshed.select(*columns))


# Expected-result SQL (DuckDB) for the three rollups, over a view named activity_events.
# Buckets are computed from epoch microseconds so the session time zone does not matter.
EVENT_STATS_5M_SQL = """
SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket, event_type,
       count(*)::BIGINT AS event_count
FROM activity_events GROUP BY 1, 2
"""

COUNTRY_STATS_5M_SQL = """
SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket, country, country_code,
       count(*)::BIGINT AS event_count, count(DISTINCT actor)::BIGINT AS unique_actors
FROM activity_events GROUP BY 1, 2, 3
"""

ACTOR_STATS_1H_SQL = """
SELECT to_timestamp((epoch_us(time) // 3600000000) * 3600) AS bucket, actor, country, company,
       count(*)::BIGINT AS event_count, count(DISTINCT repo)::BIGINT AS repos_touched
FROM activity_events GROUP BY 1, 2, 3, 4
"""

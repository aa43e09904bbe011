"""Dashboard views and lookups over the stored event table.

Trailing filters keep rows strictly after ``as_of - interval`` with no upper
bound, so future-dated events count.  The filter also names the day
partitions it needs, which prunes a day-partitioned table.  Ties in every
ordering are broken by the group keys ascending (NULLs last) and by
``event_id`` descending as text for event lists.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.json import as_variant, is_scalar_equal, variant_member, variant_text
from devpulse.functions.time import time_bucket, utc_instant

LOOKUP_COLUMNS = ("event_type", "country", "actor", "repo")


def trailing_predicate(as_of: dt.datetime | None, interval: dt.timedelta) -> Column:
    """Rows later than ``interval`` before ``as_of``, or before the time of the query if None."""
    if as_of is None:
        start = F.current_timestamp() - F.lit(interval)
        return (F.col("time") > start) & (F.col("event_date") >= F.to_date(start))
    cutoff = utc_instant(as_of) - interval
    return (F.col("time") > F.lit(cutoff)) & (F.col("event_date") >= F.lit(cutoff.date()))


def filter_trailing_interval(
    events: DataFrame, as_of: dt.datetime | None, interval: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Rows with time > as_of - interval; rows after as_of are kept too."""
    return events.where(trailing_predicate(as_of, interval))


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("time").desc(), F.col("event_id").desc())


def lookup_events(events: DataFrame, column: str, value: str) -> DataFrame:
    """Events whose ``column`` equals ``value`` exactly, newest first."""
    if column not in LOOKUP_COLUMNS:
        raise ValueError(f"column must be one of {LOOKUP_COLUMNS}")
    hits = events.where(F.col(column) == F.lit(value))
    return newest_first(hits).select(
        "time", "event_id", "event_type", "actor", "repo", "country", "detail"
    )


def search_payload(events: DataFrame, path: Sequence[str | int], value: str) -> DataFrame:
    """Events whose payload holds a string, number or boolean equal to ``value``
    at ``path`` (object keys and 0-based indexes).  The spelling of a number does not
    matter: 100, 100.0 and 1e2 find each other, but never the string "100"."""
    found = variant_member(as_variant(F.col("payload")), list(path))
    return events.where(is_scalar_equal(found, value)).select(
        "time", "event_id", "event_type", "actor", "repo"
    )


def event_rate_1m(events: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Events per minute and type over the last 30 minutes, newest minute first."""
    recent = filter_trailing_interval(events, as_of, dt.timedelta(minutes=30))
    return (
        recent.groupBy(time_bucket(60, F.col("time")).alias("minute"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.col("minute").desc(), F.col("event_type").asc())
    )


def top_countries_24h(events: DataFrame, as_of: dt.datetime | None, n: int = 30) -> DataFrame:
    """The n known countries with most events in the last 24 hours."""
    recent = filter_trailing_interval(events, as_of).where(F.col("country").isNotNull())
    return (
        recent.groupBy("country", "country_code")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("actor").alias("actors"))
        .orderBy(
            F.col("events").desc(),
            F.col("country").asc(),
            F.col("country_code").asc_nulls_last(),
        )
        .limit(n)
    )


def top_repos_24h(events: DataFrame, as_of: dt.datetime | None, n: int = 30) -> DataFrame:
    """The n repositories with most events in the last 24 hours."""
    recent = filter_trailing_interval(events, as_of)
    return (
        recent.groupBy("repo")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("actor").alias("actors"))
        .orderBy(F.col("events").desc(), F.col("repo").asc())
        .limit(n)
    )


def most_active_actors(actor_stats: DataFrame, as_of: dt.datetime, n: int = 10) -> DataFrame:
    """Actors by summed hourly counts whose bucket starts after as_of - 24 hours."""
    cutoff = utc_instant(as_of) - dt.timedelta(hours=24)
    return (
        actor_stats.where(F.col("bucket") > F.lit(cutoff))
        .groupBy("actor")
        .agg(F.sum("event_count").alias("sum"))
        .orderBy(F.col("sum").desc(), F.col("actor").asc())
        .limit(n)
    )


def country_heatmap(
    country_stats: DataFrame,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Events per known country, summed from 5-minute buckets in [start, end)."""
    rows = country_stats.where(F.col("country").isNotNull())
    if start is not None:
        rows = rows.where(F.col("bucket") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("bucket") < F.lit(end))
    return rows.groupBy("country", "country_code").agg(
        F.sum("event_count").alias("events")
    )


def recent_events(events: DataFrame, n: int = 200) -> DataFrame:
    """The logs panel: the n newest events."""
    return newest_first(events).limit(n).select(
        "time",
        "event_type",
        "actor",
        "repo",
        "detail",
        "country",
        "timezone",
        "company",
        "public_repos",
    )


def top_countries_brief(events: DataFrame, as_of: dt.datetime, n: int = 10) -> DataFrame:
    """The first n rows of the 24-hour country ranking: country and events."""
    return top_countries_24h(events, as_of, n).select("country", "events")


def first_commit_message(payload: Column) -> Column:
    """The string message of the payload's first commit; NULL otherwise."""
    msg = variant_member(as_variant(payload), ["commits", 0, "message"])
    return F.when(F.schema_of_variant(msg) == "STRING", variant_text(msg))


def latest_commit_messages(events: DataFrame, n: int = 20) -> DataFrame:
    """The n newest pushes with their first commit message (NULL when none)."""
    pushes = events.where(F.col("event_type") == "PushEvent")
    newest = newest_first(pushes).limit(n)
    return newest.select(
        "time", "actor", "event_type", first_commit_message(F.col("payload")).alias("commit_msg")
    )


# Expected-result SQL (DuckDB) for the dashboard views, over a view named activity_events,
# anchored at the newest stored event time.
_AS_OF = "(SELECT max(time) FROM activity_events)"

FILTER_TRAILING_INTERVAL_SQL = f"""
SELECT * FROM activity_events WHERE time > {_AS_OF} - INTERVAL 24 HOUR
"""

EVENT_RATE_1M_SQL = f"""
SELECT to_timestamp((epoch_us(time) // 60000000) * 60) AS minute, event_type, count(*)::BIGINT AS events
FROM activity_events WHERE time > {_AS_OF} - INTERVAL 30 MINUTE
GROUP BY 1, 2 ORDER BY minute DESC, event_type ASC
"""

TOP_COUNTRIES_24H_SQL = f"""
SELECT country, country_code, count(*)::BIGINT AS events, count(DISTINCT actor)::BIGINT AS actors
FROM activity_events WHERE time > {_AS_OF} - INTERVAL 24 HOUR AND country IS NOT NULL
GROUP BY 1, 2 ORDER BY events DESC, country ASC, country_code ASC NULLS LAST LIMIT 30
"""

TOP_REPOS_24H_SQL = f"""
SELECT repo, count(*)::BIGINT AS events, count(DISTINCT actor)::BIGINT AS actors
FROM activity_events WHERE time > {_AS_OF} - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY events DESC, repo ASC LIMIT 30
"""

MOST_ACTIVE_ACTORS_SQL = f"""
WITH hourly AS (
  SELECT to_timestamp((epoch_us(time) // 3600000000) * 3600) AS bucket, actor, count(*) AS event_count
  FROM activity_events GROUP BY 1, 2
)
SELECT actor, sum(event_count)::BIGINT AS sum FROM hourly
WHERE bucket > {_AS_OF} - INTERVAL 24 HOUR
GROUP BY actor ORDER BY sum DESC, actor ASC LIMIT 10
"""

COUNTRY_HEATMAP_SQL = """
SELECT country, country_code, count(*)::BIGINT AS events
FROM activity_events WHERE country IS NOT NULL GROUP BY 1, 2
"""

RECENT_EVENTS_SQL = """
SELECT time, event_type, actor, repo, detail, country, timezone, company, public_repos
FROM activity_events ORDER BY time DESC, event_id DESC LIMIT 200
"""

TOP_COUNTRIES_BRIEF_SQL = f"""
SELECT country, events FROM (
  SELECT country, country_code, count(*)::BIGINT AS events
  FROM activity_events WHERE time > {_AS_OF} - INTERVAL 24 HOUR AND country IS NOT NULL
  GROUP BY 1, 2 ORDER BY events DESC, country ASC, country_code ASC NULLS LAST LIMIT 10
)
"""

LOOKUP_EVENTS_BY_TYPE_SQL = """
SELECT time, event_id, event_type, actor, repo, country, detail FROM activity_events
WHERE event_type = 'ReleaseEvent' ORDER BY time DESC, event_id DESC
"""

"""When developers work and whether they come back: work sessions and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.time import time_bucket

SESSION_GAP_SECONDS = 1800


def session_pieces(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per actor, repository and slot of ``gap_seconds``: first and last time, and events.

    Rows of one slot are less than the gap apart, so a slot never spans a break.  However
    busy an actor is, no more pieces than slots remain per repository, and pieces of
    several batches add up."""
    slot = time_bucket(gap_seconds, F.col("time")).alias("slot")
    return events.groupBy("actor", "repo", slot).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events")
    )


def sessions_of_pieces(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Join pieces into sessions: one row per actor and session with its start, end, events and
    distinct repositories."""
    slots = pieces.groupBy("actor", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("actor").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(pause.isNull() | (pause >= gap_seconds * 1_000_000), F.col("first")))
    placed = starts.select("actor", "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))
    per_repo = (
        pieces.join(placed, ["actor", "slot"])
        .groupBy("actor", "session_start", "repo")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"))
    )
    return per_repo.groupBy("actor", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.count("repo").alias("repos")
    )


def work_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of each actor's events with pauses shorter than ``gap_seconds``."""
    return sessions_of_pieces(session_pieces(events, gap_seconds), gap_seconds)


def weekly_retention(events: DataFrame) -> DataFrame:
    """How many of the actors first seen in a week (from Monday) are active in later weeks.

    An actor is reduced to its weeks before anything is shuffled by week, so a busy actor
    weighs no more than any other."""
    weeks = events.groupBy("actor").agg(F.collect_set(F.to_date(F.date_trunc("week", "time"))).alias("weeks"))
    counts = (
        weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
        .groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("cohort", cohort).select(
        "first_week", "weeks_later", "cohort", "active", (F.col("active") / F.col("cohort")).alias("share")
    )


# Expected-result SQL (DuckDB) over a view named activity_events.
WORK_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY actor ORDER BY time) >= INTERVAL 30 MINUTE, true) AS opens
  FROM activity_events
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY actor ORDER BY time ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT actor, min(time) AS session_start, max(time) AS session_end, count(*)::BIGINT AS events,
       count(DISTINCT repo)::BIGINT AS repos
FROM numbered GROUP BY actor, session
"""
WORK_SESSIONS_1_DAY_SQL = WORK_SESSIONS_SQL.replace("INTERVAL 30 MINUTE", "INTERVAL 1 DAY")

WEEKLY_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT actor, date_trunc('week', time AT TIME ZONE 'UTC')::DATE AS week FROM activity_events),
firsts AS (SELECT actor, min(week) AS first_week FROM weeks GROUP BY actor),
cohorts AS (SELECT first_week, count(*)::BIGINT AS cohort FROM firsts GROUP BY first_week)
SELECT first_week, weeks_later, cohort, active, active / cohort AS share
FROM (SELECT first_week, ((week - first_week) // 7)::INT AS weeks_later, count(*)::BIGINT AS active
      FROM weeks JOIN firsts USING (actor) GROUP BY ALL) JOIN cohorts USING (first_week)
"""

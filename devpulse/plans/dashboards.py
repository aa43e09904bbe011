"""Dashboard jobs over the stored event table of a tables folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  Where a view
is anchored at an instant, ``as_of`` defaults to the newest stored event time
so that the dashboards show the latest stretch of data the table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.time import utc_instant
from devpulse.operators import rollups, views
from devpulse.sources.tables import activity_events


def latest_time(events: DataFrame) -> dt.datetime:
    """The newest event time (one scalar aggregate)."""
    value = events.agg(F.max("time").alias("t")).first()["t"]
    if value is None:
        raise ValueError("the event table is empty")
    return value


def _events_and_as_of(spark, tables_dir, as_of):
    events = activity_events(spark, tables_dir)
    return events, (as_of if as_of is not None else latest_time(events))


def event_stats_5m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.event_stats_5m(activity_events(spark, tables_dir))


def country_stats_5m_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.country_stats_5m(activity_events(spark, tables_dir))


def actor_stats_1h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.actor_stats_1h(activity_events(spark, tables_dir))


def event_rate_1m_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    return views.event_rate_1m(events, as_of)


def top_countries_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    return views.top_countries_24h(events, as_of)


def top_repos_24h_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    return views.top_repos_24h(events, as_of)


def most_active_actors_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    recent = views.filter_trailing_interval(events, as_of, dt.timedelta(hours=24))
    return views.most_active_actors(rollups.actor_stats_1h(recent), as_of)


def country_heatmap_job(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    events = activity_events(spark, tables_dir)
    bucket = dt.timedelta(minutes=5)
    if start is not None:  # the rows of the range's buckets, so that the scan prunes days
        first = utc_instant(start) - bucket
        events = events.where((F.col("time") >= F.lit(first)) & (F.col("event_date") >= F.lit(first.date())))
    if end is not None:
        last = utc_instant(end) + bucket
        events = events.where((F.col("time") <= F.lit(last)) & (F.col("event_date") <= F.lit(last.date())))
    return views.country_heatmap(rollups.country_stats_5m(events), start, end)


def country_heatmap_last_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, None)
    return country_heatmap_job(spark, tables_dir, utc_instant(as_of) - dt.timedelta(hours=24), as_of)


def filter_trailing_interval_job(
    spark: SparkSession, tables_dir: str, as_of=None, interval=dt.timedelta(hours=24)
) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    return views.filter_trailing_interval(events, as_of, interval)


def lookup_events_by_type_job(
    spark: SparkSession, tables_dir: str, event_type: str = "ReleaseEvent"
) -> DataFrame:
    return views.lookup_events(activity_events(spark, tables_dir), "event_type", event_type)


def most_frequent_actor(events: DataFrame) -> str:
    """The actor with the most stored events (ties to the smallest login)."""
    row = (
        events.groupBy("actor")
        .count()
        .orderBy(F.col("count").desc(), F.col("actor").asc())
        .first()
    )
    return row["actor"]


def lookup_events_by_actor_job(spark: SparkSession, tables_dir: str, actor=None) -> DataFrame:
    events = activity_events(spark, tables_dir)
    actor = actor if actor is not None else most_frequent_actor(events)
    return views.lookup_events(events, "actor", actor)


def search_payload_action_job(
    spark: SparkSession, tables_dir: str, value: str = "opened"
) -> DataFrame:
    return views.search_payload(activity_events(spark, tables_dir), ["action"], value)


def search_payload_release_tag_job(spark: SparkSession, tables_dir: str, tag=None) -> DataFrame:
    events = activity_events(spark, tables_dir)
    if tag is None:
        tag = (
            events.where(F.col("event_type") == "ReleaseEvent")
            .select(F.get_json_object("payload", "$.release.tag_name").alias("tag"))
            .where(F.col("tag").isNotNull())
            .orderBy("tag")
            .first()["tag"]
        )
    return views.search_payload(events, ["release", "tag_name"], tag)


def recent_events_job(spark: SparkSession, tables_dir: str, n: int = 200) -> DataFrame:
    return views.recent_events(activity_events(spark, tables_dir), n)


def top_countries_brief_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    events, as_of = _events_and_as_of(spark, tables_dir, as_of)
    return views.top_countries_brief(events, as_of)


def latest_commit_messages_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return views.latest_commit_messages(activity_events(spark, tables_dir), n)

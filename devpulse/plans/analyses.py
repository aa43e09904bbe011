"""Analysis jobs over the landed tables: rankings, activity profiles,
networks, rhythms, languages, sketches and ingest counters.

Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import (
    activity,
    decode,
    engagement,
    graph,
    influence,
    items,
    language,
    lookups,
    monitoring,
    places,
    regions,
    rhythm,
    shifts,
    sketches,
)
from devpulse.operators.decode import flatten_events
from devpulse.plans import stages
from devpulse.plans.ingest import new_feed_events
from devpulse.session import new_work_dir
from devpulse.sources import tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.activity_events(spark, tables_dir)


def repo_relevance_rank_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return activity.repo_relevance_rank(_events(spark, tables_dir), k)


def actor_contribution_rank_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return activity.actor_contribution_rank(_events(spark, tables_dir), k)


def star_burst_detection_job(spark: SparkSession, tables_dir: str, min_stars: int = 5, factor: float = 3) -> DataFrame:
    return activity.star_burst_detection(_events(spark, tables_dir), min_stars, factor)


def star_burst_detection_low_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.star_burst_detection(_events(spark, tables_dir), 2, 3)


def daily_active_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_actors(_events(spark, tables_dir))


def actor_activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_activity_span(_events(spark, tables_dir))


def repo_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repo_daily_activity(_events(spark, tables_dir))


def actor_hour_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_hour_histogram(_events(spark, tables_dir))


def rollup_threshold_alerts_job(spark: SparkSession, tables_dir: str, threshold: int = 50) -> DataFrame:
    return activity.rollup_threshold_alerts(_events(spark, tables_dir), threshold)


def rollup_threshold_alerts_low_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.rollup_threshold_alerts(_events(spark, tables_dir), 5)


def known_country_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.known_country_share(_events(spark, tables_dir))


def actor_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.actor_directory(_events(spark, tables_dir))


def lookup_coverage_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.lookup_coverage_by_day(_events(spark, tables_dir))


def shared_repo_developers_job(
    spark: SparkSession, tables_dir: str, max_actors: int = 100, min_shared: int = 2
) -> DataFrame:
    return graph.shared_repo_developers(_events(spark, tables_dir), max_actors, min_shared)


def shared_repo_developers_any_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.shared_repo_developers(_events(spark, tables_dir), 100, 1)


def developer_components_job(spark: SparkSession, tables_dir: str, max_actors: int = 100) -> DataFrame:
    return graph.developer_components(_events(spark, tables_dir), max_actors)


def actor_utc_offset_from_rhythm_job(spark: SparkSession, tables_dir: str, min_events: int = 30) -> DataFrame:
    return rhythm.actor_utc_offset_from_rhythm(_events(spark, tables_dir), min_events)


def actor_country_from_rhythm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries of the developers whose profile names none, from long event histories."""
    history = spark.read.parquet(tables.table_path(tables_dir, "developer_history"))
    return rhythm.actor_country_from_rhythm(history)


def commit_message_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = spark.read.parquet(tables.table_path(tables_dir, "message_samples")).select("text", "lang")
    return language.commit_message_language(_events(spark, tables_dir), samples)


def approx_unique_actors_by_country_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_unique_actors_by_country_day(_events(spark, tables_dir))


def approx_top_repos_job(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    return sketches.approx_top_repos(_events(spark, tables_dir), k)


def _accepted_with_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flatten_events(stages.decoded_copies(spark, tables_dir), keep=["ingested_at"])
    return decode.enforce_required_columns(flat).select(*decode.MESSAGE_KEY, "time", "ingested_at").distinct()


def ingest_lag_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.ingest_lag_by_day(monitoring.lag_rows(_accepted_with_stamp(spark, tables_dir)))


def approx_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_lag_quantiles(monitoring.lag_rows(_accepted_with_stamp(spark, tables_dir)))


def redelivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.redelivery_report(tables.raw_messages(spark, tables_dir))


def poll_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = tables.feed_pages(spark, tables_dir)
    return monitoring.poll_stats(pages, new_feed_events(pages))


def ingest_run_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = decode.judge_messages(tables.raw_messages(spark, tables_dir)).checkpoint()
    profiles = lookups.build_profile_lookup(tables.profile_responses(spark, tables_dir))
    return monitoring.ingest_run_stats(judged.where("accepted"), judged.where("NOT accepted"), profiles)


def country_innovation_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.country_innovation_by_day(_events(spark, tables_dir))


def repo_home_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.repo_home_country(_events(spark, tables_dir))


def innovation_by_country_job(spark: SparkSession, tables_dir: str, min_stars: int = 5, factor: float = 3) -> DataFrame:
    return regions.innovation_by_country(_events(spark, tables_dir), min_stars, factor)


def topics_by_country_job(spark: SparkSession, tables_dir: str, min_actors: int = 5) -> DataFrame:
    return regions.topics_by_country(_events(spark, tables_dir), min_actors)


def work_sessions_job(spark: SparkSession, tables_dir: str, gap_seconds: int = engagement.SESSION_GAP_SECONDS) -> DataFrame:
    return engagement.work_sessions(_events(spark, tables_dir), gap_seconds)


def weekly_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.weekly_retention(_events(spark, tables_dir))


def star_to_merge_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.star_to_merge_paths(_events(spark, tables_dir))


def profile_at_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.profile_at_event_time(
        _events(spark, tables_dir), tables.profile_responses(spark, tables_dir), tables.geocode_responses(spark, tables_dir)
    )


def approx_actors_in_range_job(
    spark: SparkSession, tables_dir: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Store hourly sketches, one partition per day, and answer the range from them."""
    path = f"{new_work_dir(spark, 'actor_sketches')}/hourly"
    hourly = sketches.hourly_actor_sketches(_events(spark, tables_dir)).withColumn("day", F.to_date("hour"))
    hourly.write.partitionBy("day").parquet(path)
    return sketches.approx_actors_in_range(spark.read.parquet(path), start, end)


def similar_repos_job(spark: SparkSession, tables_dir: str, min_similarity: float = 0.25, min_actors: int = 5) -> DataFrame:
    return graph.similar_repos(_events(spark, tables_dir), min_similarity, min_actors)


def repo_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.repo_influence(_events(spark, tables_dir))


def actor_country_from_collaborators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.actor_country_from_collaborators(_events(spark, tables_dir))


def repo_activity_shifts_job(spark: SparkSession, tables_dir: str, penalty: float = 10) -> DataFrame:
    return shifts.repo_activity_shifts(_events(spark, tables_dir), penalty)


def developers_near_places_job(spark: SparkSession, tables_dir: str, radius_km: float = 50) -> DataFrame:
    lookup = lookups.build_geocode_lookup(tables.geocode_responses(spark, tables_dir))
    return places.developers_near_places(_events(spark, tables_dir), lookup, radius_km)


def innovation_hubs_job(spark: SparkSession, tables_dir: str, radius_km: float = 100) -> DataFrame:
    return places.innovation_hubs(_events(spark, tables_dir), radius_km)

"""Each query with expected-result SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

from functools import partial

import pytest

from devpulse.operators import activity, engagement, graph, items, monitoring, regions, rollups, views
from devpulse.plans import analyses, dashboards, stages
from devpulse.streaming.activity import stream_time_to_close_job
from tests.compare import assert_same, duck

CASES = [
    ("event_stats_5m", dashboards.event_stats_5m_job, rollups.EVENT_STATS_5M_SQL, False),
    ("country_stats_5m", dashboards.country_stats_5m_job, rollups.COUNTRY_STATS_5M_SQL, False),
    ("actor_stats_1h", dashboards.actor_stats_1h_job, rollups.ACTOR_STATS_1H_SQL, False),
    ("event_rate_1m", dashboards.event_rate_1m_job, views.EVENT_RATE_1M_SQL, True),
    ("top_countries_24h", dashboards.top_countries_24h_job, views.TOP_COUNTRIES_24H_SQL, True),
    ("top_repos_24h", dashboards.top_repos_24h_job, views.TOP_REPOS_24H_SQL, True),
    ("most_active_actors", dashboards.most_active_actors_job, views.MOST_ACTIVE_ACTORS_SQL, True),
    ("country_heatmap", dashboards.country_heatmap_job, views.COUNTRY_HEATMAP_SQL, False),
    ("recent_events", dashboards.recent_events_job, views.RECENT_EVENTS_SQL, True),
    ("top_countries_brief", dashboards.top_countries_brief_job, views.TOP_COUNTRIES_BRIEF_SQL, True),
    ("filter_trailing_interval", dashboards.filter_trailing_interval_job, views.FILTER_TRAILING_INTERVAL_SQL, False),
    ("lookup_events", dashboards.lookup_events_by_type_job, views.LOOKUP_EVENTS_BY_TYPE_SQL, True),
    ("repo_relevance_rank", analyses.repo_relevance_rank_job, activity.REPO_RELEVANCE_RANK_SQL, True),
    ("daily_active_actors", analyses.daily_active_actors_job, activity.DAILY_ACTIVE_ACTORS_SQL, False),
    ("actor_activity_span", analyses.actor_activity_span_job, activity.ACTOR_ACTIVITY_SPAN_SQL, False),
    ("actor_hour_histogram", analyses.actor_hour_histogram_job, activity.ACTOR_HOUR_HISTOGRAM_SQL, False),
    ("rollup_threshold_alerts", analyses.rollup_threshold_alerts_job, activity.ROLLUP_THRESHOLD_ALERTS_SQL, False),
    ("known_country_share", analyses.known_country_share_job, activity.KNOWN_COUNTRY_SHARE_SQL, False),
    ("actor_directory", analyses.actor_directory_job, activity.ACTOR_DIRECTORY_SQL, False),
    ("lookup_coverage_by_day", analyses.lookup_coverage_by_day_job, activity.LOOKUP_COVERAGE_BY_DAY_SQL, False),
    ("shared_repo_developers", analyses.shared_repo_developers_job, graph.SHARED_REPO_DEVELOPERS_SQL, False),
    ("redelivery_report", analyses.redelivery_report_job, monitoring.REDELIVERY_REPORT_SQL, False),
    ("time_bucket", stages.time_bucket_job, stages.TIME_BUCKET_SQL, False),
    ("payload_path", stages.payload_path_job, stages.PAYLOAD_PATH_SQL, False),
    ("repo_daily_activity", analyses.repo_daily_activity_job, activity.REPO_DAILY_ACTIVITY_SQL, False),
    ("actor_contribution_rank", analyses.actor_contribution_rank_job, activity.ACTOR_CONTRIBUTION_RANK_SQL, True),
    ("star_burst_detection_low", analyses.star_burst_detection_low_job, activity.STAR_BURST_DETECTION_LOW_SQL, False),
    ("country_innovation_by_day", analyses.country_innovation_by_day_job, regions.COUNTRY_INNOVATION_BY_DAY_SQL, False),
    ("repo_home_country", analyses.repo_home_country_job, regions.REPO_HOME_COUNTRY_SQL, False),
    ("innovation_by_country", analyses.innovation_by_country_job, regions.INNOVATION_BY_COUNTRY_SQL, False),
    ("work_sessions", analyses.work_sessions_job, engagement.WORK_SESSIONS_SQL, False),
    ("work_sessions_1_day", partial(analyses.work_sessions_job, gap_seconds=86_400), engagement.WORK_SESSIONS_1_DAY_SQL, False),
    ("weekly_retention", analyses.weekly_retention_job, engagement.WEEKLY_RETENTION_SQL, False),
    ("star_to_merge_paths", analyses.star_to_merge_paths_job, items.STAR_TO_MERGE_PATHS_SQL, False),
    ("stream_time_to_close", stream_time_to_close_job, items.TIME_TO_CLOSE_SQL, False),
    ("similar_repos", analyses.similar_repos_job, graph.SIMILAR_REPOS_SQL, False),
    ("similar_repos_low", partial(analyses.similar_repos_job, min_similarity=0.1), graph.SIMILAR_REPOS_LOW_SQL, False),
    ("topics_by_country", analyses.topics_by_country_job, regions.TOPICS_BY_COUNTRY_SQL, False),
    ("topics_by_country_all", partial(analyses.topics_by_country_job, min_actors=1), regions.TOPICS_BY_COUNTRY_ALL_SQL, False),
    ("star_burst_detection", analyses.star_burst_detection_job, activity.STAR_BURST_DETECTION_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, name, job, sql, ordered, scale):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered)


def test_time_bucket_edges(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from devpulse.functions.time import time_bucket

    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 12, 4, 59, 999999),), (dt.datetime(2024, 1, 1, 12, 5, 0),)], "t timestamp"
    )
    got = [r[0] for r in df.select(time_bucket(300, F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 12, 0), dt.datetime(2024, 1, 1, 12, 5)]


def test_stage_jobs_keep_row_counts(spark, sf01):
    decoded = stages.decode_events_job(spark, sf01).count()
    quarantined = stages.quarantine_malformed_job(spark, sf01).count()
    raw = spark.read.parquet(f"{sf01}/raw_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).count()
    assert decoded + quarantined == raw
    flat = stages.flatten_events_job(spark, sf01).count()
    assert flat == decoded

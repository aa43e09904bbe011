"""Activity analyses over the stored event table: rankings, daily and per-actor
profiles, per-repository activity and lookup coverage.

All are grouped aggregates with partial (map-side) aggregation, so a hot
actor or repository is pre-counted in every task before the shuffle.  Top-k
rankings take the first k in one ordered pass and number only those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.detail import commit_count
from devpulse.functions.time import time_bucket
from devpulse.operators.rollups import event_stats_5m


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def _opened() -> Column:
    return F.get_json_object(F.col("payload"), "$.action") == F.lit("opened")


def _pushed_commits() -> Column:
    return F.when(_is("PushEvent"), commit_count(F.col("payload"))).otherwise(F.lit(0))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank (window over k rows only)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def repo_relevance_rank(events: DataFrame, k: int = 100) -> DataFrame:
    """Repositories by stars + forks + pushes (named repos only)."""
    per_repo = (
        events.where(F.col("repo") != "")
        .groupBy("repo")
        .agg(
            F.count_if(_is("WatchEvent")).alias("stars"),
            F.count_if(_is("ForkEvent")).alias("forks"),
            F.count_if(_is("PushEvent")).alias("pushes"),
            F.count(F.lit(1)).alias("events"),
        )
        .withColumn("score", F.col("stars") + F.col("forks") + F.col("pushes"))
    )
    order = [F.col("score").desc(), F.col("events").desc(), F.col("repo").asc()]
    return _ranked(per_repo, order, k).select(
        "rank", "repo", "stars", "forks", "pushes", "events", "score"
    )


def actor_contribution_rank(events: DataFrame, k: int = 100) -> DataFrame:
    """Actors by commits pushed + pull requests opened + issues opened + reviews."""
    per_actor = (
        events.groupBy("actor")
        .agg(
            F.sum(_pushed_commits()).cast("bigint").alias("commits"),
            F.count_if(_is("PullRequestEvent") & _opened()).alias("prs"),
            F.count_if(_is("IssuesEvent") & _opened()).alias("issues"),
            F.count_if(_is("PullRequestReviewEvent")).alias("reviews"),
        )
        .withColumn(
            "score", F.col("commits") + F.col("prs") + F.col("issues") + F.col("reviews")
        )
    )
    order = [F.col("score").desc(), F.col("actor").asc()]
    return _ranked(per_actor, order, k).select(
        "rank", "actor", "commits", "prs", "issues", "reviews", "score"
    )


def daily_stars(events: DataFrame) -> DataFrame:
    return (
        events.where(_is("WatchEvent"))
        .groupBy("repo", "event_date")
        .agg(F.count(F.lit(1)).alias("stars"))
    )


def star_burst_detection(events: DataFrame, min_stars: int = 5, factor: float = 3) -> DataFrame:
    """(repo, day) whose stars reach ``min_stars`` and ``factor`` x (baseline + 1),
    the baseline being the mean daily stars of the 7 preceding dates (missing
    dates count 0).  The window holds one row per starred day of a repository."""
    day_number = F.datediff(F.col("event_date"), F.lit("1970-01-01"))
    trailing = Window.partitionBy("repo").orderBy(day_number).rangeBetween(-7, -1)
    stars = daily_stars(events).withColumn(
        "baseline", F.coalesce(F.sum("stars").over(trailing), F.lit(0)).cast("double") / 7.0
    )
    burst = (F.col("stars") >= min_stars) & (
        F.col("stars") >= F.lit(factor) * (F.col("baseline") + 1.0)
    )
    return stars.where(burst).select("repo", "event_date", "stars", "baseline")


def daily_active_actors(events: DataFrame) -> DataFrame:
    """Per day: events, distinct actors and repos, and actors first seen that day."""
    daily = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("actor").alias("actors"),
        F.countDistinct("repo").alias("repos"),
    )
    first_days = (
        events.groupBy("actor")
        .agg(F.to_date(F.min("time")).alias("event_date"))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("new_actors"))
    )
    return daily.join(first_days, "event_date", "left").select(
        "event_date",
        "events",
        "actors",
        "repos",
        F.coalesce(F.col("new_actors"), F.lit(0)).cast("bigint").alias("new_actors"),
    )


def actor_activity_span(events: DataFrame) -> DataFrame:
    """Per actor: first and last activity, events, active days and repositories."""
    return events.groupBy("actor").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("event_date").alias("active_days"),
        F.countDistinct("repo").alias("repos"),
    )


def repo_daily_activity(events: DataFrame) -> DataFrame:
    """Per repository and day: events, pushes, commits, stars, forks, opened PRs and issues."""
    return events.groupBy("event_date", "repo").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is("PushEvent")).alias("pushes"),
        F.sum(_pushed_commits()).cast("bigint").alias("commits"),
        F.count_if(_is("WatchEvent")).alias("stars"),
        F.count_if(_is("ForkEvent")).alias("forks"),
        F.count_if(_is("PullRequestEvent") & _opened()).alias("prs_opened"),
        F.count_if(_is("IssuesEvent") & _opened()).alias("issues_opened"),
    )


def actor_hour_histogram(events: DataFrame) -> DataFrame:
    """Per actor and UTC hour of day (0-23): events."""
    hour = F.hour(time_bucket(3600, F.col("time"))).cast("int")
    return events.groupBy("actor", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def rollup_threshold_alerts(events: DataFrame, threshold: int = 50) -> DataFrame:
    """5-minute buckets in which an event type reaches ``threshold`` events."""
    return event_stats_5m(events).where(F.col("event_count") >= threshold)


def known_country_share(events: DataFrame) -> DataFrame:
    """Per day: active actors, those with a known country that day, and the share."""
    known_actor = F.when(F.col("country").isNotNull(), F.col("actor"))
    return (
        events.groupBy("event_date")
        .agg(
            F.countDistinct("actor").alias("actors"),
            F.countDistinct(known_actor).alias("actors_with_country"),
        )
        .withColumn("share", F.col("actors_with_country") / F.col("actors"))
    )


def actor_directory(events: DataFrame) -> DataFrame:
    """One row per actor with the profile columns of their latest event
    (greatest time, then greatest event_id as text)."""
    profile = F.struct("location", "country", "country_code", "company", "public_repos")
    latest = F.max_by(profile, F.struct("time", "event_id")).alias("p")
    return events.groupBy("actor").agg(
        latest, F.count(F.lit(1)).alias("events"), F.max("time").alias("last_seen")
    ).select(
        "actor",
        "p.location",
        "p.country",
        "p.country_code",
        "p.company",
        "p.public_repos",
        "events",
        "last_seen",
    )


def lookup_coverage_by_day(events: DataFrame) -> DataFrame:
    """Per day: events and how many carry a profile, location, country, company."""
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("public_repos").alias("with_profile"),
        F.count("location").alias("with_location"),
        F.count("country").alias("with_country"),
        F.count("company").alias("with_company"),
    )


# Expected-result SQL (DuckDB) over a view named activity_events.
REPO_RELEVANCE_RANK_SQL = """
SELECT (row_number() OVER (ORDER BY score DESC, events DESC, repo ASC))::INT AS rank, *
FROM (
  SELECT repo,
         count(*) FILTER (WHERE event_type = 'WatchEvent')::BIGINT AS stars,
         count(*) FILTER (WHERE event_type = 'ForkEvent')::BIGINT AS forks,
         count(*) FILTER (WHERE event_type = 'PushEvent')::BIGINT AS pushes,
         count(*)::BIGINT AS events,
         (count(*) FILTER (WHERE event_type IN ('WatchEvent', 'ForkEvent', 'PushEvent')))::BIGINT AS score
  FROM activity_events WHERE repo <> '' GROUP BY repo
)
QUALIFY rank <= 100
"""

DAILY_ACTIVE_ACTORS_SQL = """
WITH firsts AS (
  SELECT actor, min(time) AS first_time FROM activity_events GROUP BY actor
), first_days AS (
  SELECT CAST(first_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n FROM firsts GROUP BY 1
)
SELECT d.event_date, d.events, d.actors, d.repos, coalesce(f.n, 0)::BIGINT AS new_actors
FROM (
  SELECT event_date, count(*)::BIGINT AS events, count(DISTINCT actor)::BIGINT AS actors,
         count(DISTINCT repo)::BIGINT AS repos
  FROM activity_events GROUP BY event_date
) d LEFT JOIN first_days f USING (event_date)
"""

ACTOR_ACTIVITY_SPAN_SQL = """
SELECT actor, min(time) AS first_seen, max(time) AS last_seen, count(*)::BIGINT AS events,
       count(DISTINCT event_date)::BIGINT AS active_days, count(DISTINCT repo)::BIGINT AS repos
FROM activity_events GROUP BY actor
"""

ACTOR_HOUR_HISTOGRAM_SQL = """
SELECT actor, (extract(hour FROM time AT TIME ZONE 'UTC'))::INT AS hour, count(*)::BIGINT AS events
FROM activity_events GROUP BY 1, 2
"""

ROLLUP_THRESHOLD_ALERTS_SQL = """
SELECT * FROM (
  SELECT to_timestamp((epoch_us(time) // 300000000) * 300) AS bucket, event_type,
         count(*)::BIGINT AS event_count
  FROM activity_events GROUP BY 1, 2
) WHERE event_count >= 50
"""

KNOWN_COUNTRY_SHARE_SQL = """
SELECT event_date, count(DISTINCT actor)::BIGINT AS actors,
       count(DISTINCT actor) FILTER (WHERE country IS NOT NULL)::BIGINT AS actors_with_country,
       count(DISTINCT actor) FILTER (WHERE country IS NOT NULL) / count(DISTINCT actor) AS share
FROM activity_events GROUP BY event_date
"""

ACTOR_DIRECTORY_SQL = """
SELECT actor, location, country, country_code, company, public_repos, events, last_seen FROM (
  SELECT *, count(*) OVER (PARTITION BY actor)::BIGINT AS events,
         max(time) OVER (PARTITION BY actor) AS last_seen,
         row_number() OVER (PARTITION BY actor ORDER BY time DESC, event_id DESC) AS rn
  FROM activity_events
) WHERE rn = 1
"""

LOOKUP_COVERAGE_BY_DAY_SQL = """
SELECT event_date, count(*)::BIGINT AS events, count(public_repos)::BIGINT AS with_profile,
       count(location)::BIGINT AS with_location, count(country)::BIGINT AS with_country,
       count(company)::BIGINT AS with_company
FROM activity_events GROUP BY event_date
"""

_COMMITS = """CASE WHEN event_type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'
                   THEN json_array_length(payload, '$.commits') ELSE 0 END"""
_OPENED = "json_extract_string(payload, '$.action') = 'opened' AND json_type(payload, '$.action') = 'VARCHAR'"

REPO_DAILY_ACTIVITY_SQL = f"""
SELECT event_date, repo, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'PushEvent')::BIGINT AS pushes,
       sum({_COMMITS})::BIGINT AS commits,
       count(*) FILTER (WHERE event_type = 'WatchEvent')::BIGINT AS stars,
       count(*) FILTER (WHERE event_type = 'ForkEvent')::BIGINT AS forks,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND {_OPENED})::BIGINT AS prs_opened,
       count(*) FILTER (WHERE event_type = 'IssuesEvent' AND {_OPENED})::BIGINT AS issues_opened
FROM activity_events GROUP BY 1, 2
"""

ACTOR_CONTRIBUTION_RANK_SQL = f"""
SELECT (row_number() OVER (ORDER BY score DESC, actor ASC))::INT AS rank, *
FROM (
  SELECT actor, commits, prs, issues, reviews, (commits + prs + issues + reviews)::BIGINT AS score FROM (
    SELECT actor, sum({_COMMITS})::BIGINT AS commits,
           count(*) FILTER (WHERE event_type = 'PullRequestEvent' AND {_OPENED})::BIGINT AS prs,
           count(*) FILTER (WHERE event_type = 'IssuesEvent' AND {_OPENED})::BIGINT AS issues,
           count(*) FILTER (WHERE event_type = 'PullRequestReviewEvent')::BIGINT AS reviews
    FROM activity_events GROUP BY actor
  )
)
QUALIFY rank <= 100
"""

STAR_BURST_DETECTION_LOW_SQL = """
WITH stars AS (
  SELECT repo, event_date, count(*)::BIGINT AS stars FROM activity_events
  WHERE event_type = 'WatchEvent' GROUP BY 1, 2
), with_base AS (
  SELECT repo, event_date, stars,
         coalesce(sum(stars) OVER (PARTITION BY repo ORDER BY event_date
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7.0 AS baseline
  FROM stars
)
SELECT repo, event_date, stars, baseline::DOUBLE AS baseline FROM with_base
WHERE stars >= 2 AND stars >= 3 * (baseline + 1)
"""

STAR_BURST_DETECTION_SQL = STAR_BURST_DETECTION_LOW_SQL.replace("stars >= 2 AND", "stars >= 5 AND")

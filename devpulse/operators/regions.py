"""Regional innovation: what developers of each country contribute, and where repositories come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.json import as_variant
from devpulse.operators.activity import STAR_BURST_DETECTION_SQL, star_burst_detection
from devpulse.operators.rhythm import known_countries

# Event types that show attention to a repository, not work on it.
ATTENTION_TYPES = ("WatchEvent", "ForkEvent")


def country_innovation_by_day(events: DataFrame) -> DataFrame:
    """Per day and stored country (NULL is its own group): distinct actors, stars, new
    repositories (branches and tags do not count) and releases."""
    kind = F.col("event_type")
    ref_type = F.try_variant_get(as_variant(F.col("payload")), F.lit("$.ref_type"), "string")
    created = F.when(kind == "CreateEvent", F.coalesce(ref_type == "repository", F.lit(False))).otherwise(F.lit(False))
    # One row per actor first, so that the distinct count needs no copy of the rows.
    per_actor = events.groupBy("event_date", "country", "actor").agg(
        F.count_if(kind == "WatchEvent").alias("stars"),
        F.count_if(created).alias("new_repos"),
        F.count_if(kind == "ReleaseEvent").alias("releases"),
    )
    sums = [F.sum(c).alias(c) for c in ("stars", "new_repos", "releases")]
    return per_actor.groupBy("event_date", "country").agg(F.count("actor").alias("actors"), *sums)


def contributors(events: DataFrame) -> DataFrame:
    """The distinct (repo, actor) with work on a named repository; attention does not count."""
    work = events.where((F.col("repo") != "") & ~F.col("event_type").isin(*ATTENTION_TYPES))
    return work.select("repo", "actor").distinct()


def topics_by_country(events: DataFrame, min_actors: int = 5) -> DataFrame:
    """Topics of the repositories that a country's developers contribute to, and how much more
    common each is there (``share``) than among all developers with a known country.

    A topic is a run of letters in the repository's own name, lower-cased.  Every actor has
    one country, so the world's figures are sums over countries."""
    name = F.regexp_replace("repo", "^[^/]*/", "")
    topics = F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"\p{L}+"), F.lit(0)))
    people = known_countries(events).withColumnRenamed("known_country", "country")
    interests = contributors(events).select("actor", F.explode(topics).alias("topic")).distinct().join(people, "actor")
    counts = interests.groupBy("country", "topic").agg(F.count(F.lit(1)).alias("actors"))
    totals = people.groupBy("country").agg(F.count(F.lit(1)).alias("residents"))
    totals = totals.withColumn("everyone", F.sum("residents").over(Window.partitionBy()))  # one row per country
    world = counts.groupBy("topic").agg(F.sum("actors").alias("world_actors"))
    share, world_share = F.col("actors") / F.col("residents"), F.col("world_actors") / F.col("everyone")
    joined = counts.where(F.col("actors") >= min_actors).join(totals, "country").join(world, "topic")
    return joined.select("country", "topic", "actors", share.alias("share"), world_share.alias("world_share"), (share / world_share).alias("lift"))


def repo_home_country(events: DataFrame) -> DataFrame:
    """Per repository with a contributor: the country of most contributors, where an actor's
    country is its latest known one and ties go to the least country name."""
    located = contributors(events).join(known_countries(events), "actor", "left")
    per_country = located.groupBy("repo", F.col("known_country").alias("country")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("country").isNotNull()
    best = F.min(F.when(known, F.struct((-F.col("n")).alias("rank"), F.col("country"))))
    return (
        per_country.groupBy("repo")
        .agg(
            best.alias("best"),
            F.sum("n").alias("contributors"),
            F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known_contributors"),
        )
        .select(
            "repo",
            F.col("best.country").alias("home_country"),
            "contributors",
            "known_contributors",
            F.coalesce(-F.col("best.rank"), F.lit(0)).cast("bigint").alias("home_contributors"),
        )
    )


def innovation_by_country(events: DataFrame, min_stars: int = 5, factor: float = 3) -> DataFrame:
    """Per home country of repositories: how many there are, the stars they draw, those from
    abroad, their releases, and how many had a star burst (``min_stars`` and ``factor`` as in
    ``star_burst_detection``)."""
    homes = repo_home_country(events).where(F.col("home_country").isNotNull()).select("repo", "home_country")
    kind = F.col("event_type")
    drawn = (
        events.where(kind.isin("WatchEvent", "ReleaseEvent"))
        .groupBy("repo", "actor")
        .agg(F.count_if(kind == "WatchEvent").alias("stars"), F.count_if(kind == "ReleaseEvent").alias("releases"))
        .join(known_countries(events), "actor", "left")
        .groupBy("repo", "known_country")
        .agg(F.sum("stars").alias("stars"), F.sum("releases").alias("releases"))
    )
    bursts = star_burst_detection(events, min_stars, factor).select("repo").distinct().withColumn("burst", F.lit(1))
    abroad = F.col("known_country") != F.col("home_country")
    per_repo = (
        homes.join(drawn, "repo", "left")
        .groupBy("repo", "home_country")
        .agg(
            F.sum("stars").alias("stars"),
            F.sum(F.when(abroad, F.col("stars"))).alias("foreign_stars"),
            F.sum("releases").alias("releases"),
        )
        .join(bursts, "repo", "left")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("stars", "foreign_stars", "releases")]
    return (
        per_repo.groupBy(F.col("home_country").alias("country"))
        .agg(F.count(F.lit(1)).alias("repos"), *sums, F.count("burst").alias("burst_repos"))
        .withColumn("stars_per_repo", F.col("stars") / F.col("repos"))
    )


# Expected-result SQL (DuckDB) over a view named activity_events.
COUNTRY_INNOVATION_BY_DAY_SQL = """
SELECT event_date, country, count(DISTINCT actor)::BIGINT AS actors,
       count(*) FILTER (event_type = 'WatchEvent')::BIGINT AS stars,
       count(*) FILTER (event_type = 'CreateEvent' AND payload ->> '$.ref_type' = 'repository')::BIGINT AS new_repos,
       count(*) FILTER (event_type = 'ReleaseEvent')::BIGINT AS releases
FROM activity_events GROUP BY 1, 2
"""
REPO_HOME_COUNTRY_SQL = """
WITH home AS (SELECT actor, arg_max(country, (time, event_id)) AS country
              FROM activity_events WHERE country IS NOT NULL GROUP BY actor),
work AS (SELECT DISTINCT repo, actor FROM activity_events
         WHERE repo <> '' AND event_type NOT IN ('WatchEvent', 'ForkEvent')),
counts AS (SELECT repo, country, count(*) AS n FROM work LEFT JOIN home USING (actor) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo ORDER BY country IS NULL, n DESC, country) AS place FROM counts)
SELECT repo, max(country) FILTER (place = 1) AS home_country, sum(n)::BIGINT AS contributors,
       coalesce(sum(n) FILTER (country IS NOT NULL), 0)::BIGINT AS known_contributors,
       coalesce(max(n) FILTER (place = 1 AND country IS NOT NULL), 0)::BIGINT AS home_contributors
FROM ranked GROUP BY repo
"""
INNOVATION_BY_COUNTRY_SQL = f"""
WITH homes AS (SELECT repo, home_country FROM ({REPO_HOME_COUNTRY_SQL}) WHERE home_country IS NOT NULL),
bursts AS (SELECT DISTINCT repo FROM ({STAR_BURST_DETECTION_SQL})),
people AS (SELECT actor, arg_max(country, (time, event_id)) AS lives
           FROM activity_events WHERE country IS NOT NULL GROUP BY actor),
drawn AS (SELECT home_country, count(*) FILTER (event_type = 'WatchEvent') AS stars,
                 count(*) FILTER (event_type = 'WatchEvent' AND lives <> home_country) AS foreign_stars,
                 count(*) FILTER (event_type = 'ReleaseEvent') AS releases
          FROM activity_events JOIN homes USING (repo) LEFT JOIN people USING (actor) GROUP BY 1),
repos AS (SELECT home_country, count(*) AS repos, count(*) FILTER (repo IN (SELECT repo FROM bursts)) AS burst_repos
          FROM homes GROUP BY 1)
SELECT home_country AS country, repos::BIGINT AS repos, stars::BIGINT AS stars, foreign_stars::BIGINT AS foreign_stars,
       releases::BIGINT AS releases, burst_repos::BIGINT AS burst_repos, stars / repos AS stars_per_repo
FROM repos JOIN drawn USING (home_country)
"""
TOPICS_BY_COUNTRY_SQL = """
WITH people AS (SELECT actor, arg_max(country, (time, event_id)) AS country
                FROM activity_events WHERE country IS NOT NULL GROUP BY actor),
interests AS (SELECT DISTINCT actor, unnest(regexp_extract_all(lower(regexp_replace(repo, '^[^/]*/', '')), '\\p{L}+')) AS topic
              FROM activity_events WHERE repo <> '' AND event_type NOT IN ('WatchEvent', 'ForkEvent')),
counts AS (SELECT country, topic, count(*)::BIGINT AS actors FROM interests JOIN people USING (actor) GROUP BY ALL),
shares AS (SELECT *, actors / (SELECT count(*) FROM people p WHERE p.country = c.country) AS share,
                  sum(actors) OVER (PARTITION BY topic) / (SELECT count(*) FROM people) AS world_share FROM counts c)
SELECT *, share / world_share AS lift FROM shares WHERE actors >= 5
"""
TOPICS_BY_COUNTRY_ALL_SQL = TOPICS_BY_COUNTRY_SQL.replace("actors >= 5", "actors >= 1")

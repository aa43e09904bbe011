"""Issues and pull requests: their events, how long they stay open, and paths that lead to a merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.json import as_variant

#: The payload member that describes the item, by event type.
ITEM_MEMBERS = {"IssuesEvent": "issue", "PullRequestEvent": "pull_request"}
CLOSE_WITHIN_DAYS = 90


def _whole_number(payload: Column, path: str) -> Column:
    """The JSON integer at a path; NULL for anything else, fractions and texts included."""
    value = F.try_variant_get(payload, F.lit(path), "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def item_events(events: DataFrame) -> DataFrame:
    """Rows on issues and pull requests of named repositories: repo, event_type, number (NULL
    unless a JSON integer), action, merged, actor and time."""
    rows = events.where(F.col("event_type").isin(*ITEM_MEMBERS) & (F.col("repo") != "")).withColumn("_p", as_variant(F.col("payload")))
    kind, number = F.col("event_type"), F.lit(None).cast("bigint")
    for event_type, member in ITEM_MEMBERS.items():
        number = F.when(kind == event_type, _whole_number(F.col("_p"), f"$.{member}.number")).otherwise(number)
    merged = F.try_variant_get("_p", F.lit("$.pull_request.merged"), "variant")
    return rows.select(
        "repo",
        "event_type",
        number.alias("number"),
        F.try_variant_get("_p", F.lit("$.action"), "string").alias("action"),
        F.coalesce((F.schema_of_variant(merged) == "BOOLEAN") & merged.try_cast("boolean"), F.lit(False)).alias("merged"),
        "actor",
        "time",
    )


def item_lifetimes(items: DataFrame) -> DataFrame:
    """Per item with an opening: when it was first opened and first closed after that.

    ``items`` holds repo, event_type, number, ``opened_at`` (the first opening) and ``closings``
    (times of all closings).  A closing counts up to ``CLOSE_WITHIN_DAYS`` days after the opening."""
    latest = F.col("opened_at") + F.expr(f"INTERVAL {CLOSE_WITHIN_DAYS} DAYS")
    later = F.filter("closings", lambda t: (t >= F.col("opened_at")) & (t <= latest))
    rows = items.where(F.col("opened_at").isNotNull()).withColumn("closed_at", F.array_min(later))
    hours = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / F.lit(3.6e9)
    return rows.select("repo", "event_type", "number", "opened_at", "closed_at", hours.alias("hours_open"))


def item_times(events: DataFrame) -> DataFrame:
    """Per numbered item: its first opening and the distinct times of its closings.  Works on
    tables and, with state per item, on streams."""
    action = F.col("action")
    return (
        item_events(events)
        .where(F.col("number").isNotNull() & action.isin("opened", "closed"))
        .groupBy("repo", "event_type", "number")
        .agg(
            F.min(F.when(action == "opened", F.col("time"))).alias("opened_at"),
            F.collect_set(F.when(action == "closed", F.col("time"))).alias("closings"),
        )
    )


def star_to_merge_paths(events: DataFrame) -> DataFrame:
    """Per actor and starred repository: when they first starred it, then forked it, then opened
    a pull request there, and when one of those was merged.  Each step counts from the one
    before it on; a step not reached is NULL, and so are those after it."""
    on_repo = ["actor", "repo"]

    def times(event_type: str) -> DataFrame:
        return events.where((F.col("event_type") == event_type) & (F.col("repo") != "")).select(*on_repo, "time")

    stars = times("WatchEvent").groupBy(*on_repo).agg(F.min("time").alias("starred_at"))
    forks = times("ForkEvent").join(stars, on_repo).where("time >= starred_at").groupBy(*on_repo).agg(F.min("time").alias("forked_at"))
    pulls = item_events(events.where("event_type = 'PullRequestEvent'"))
    opened = (
        pulls.where("action = 'opened'")
        .join(forks, on_repo)
        .where("time >= forked_at")
        .groupBy(*on_repo, "number")
        .agg(F.min("time").alias("opened_at"))
    )
    merges = pulls.where("action = 'closed' AND merged AND number IS NOT NULL").select("repo", "number", F.col("time").alias("merged_at"))
    merged = opened.join(merges, ["repo", "number"]).where("merged_at >= opened_at").groupBy(*on_repo).agg(F.min("merged_at").alias("merged_at"))
    first_opened = opened.groupBy(*on_repo).agg(F.min("opened_at").alias("opened_at"))
    paths = stars.join(forks, on_repo, "left").join(first_opened, on_repo, "left").join(merged, on_repo, "left")
    return paths.select(*on_repo, "starred_at", "forked_at", "opened_at", "merged_at")


# Expected-result SQL (DuckDB) over a view named activity_events.
_ITEMS = """
SELECT repo, event_type, actor, time, payload ->> '$.action' AS action,
       CASE WHEN json_type(payload, '$.' || member || '.number') IN ('UBIGINT', 'BIGINT')
            THEN (payload ->> ('$.' || member || '.number'))::BIGINT END AS number,
       json_type(payload, '$.pull_request.merged') = 'BOOLEAN' AND payload ->> '$.pull_request.merged' = 'true' AS merged
FROM (SELECT *, CASE event_type WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS member FROM activity_events
      WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND repo <> '')
"""
TIME_TO_CLOSE_SQL = f"""
WITH items AS ({_ITEMS}),
opened AS (SELECT repo, event_type, number, min(time) AS opened_at FROM items
           WHERE action = 'opened' AND number IS NOT NULL GROUP BY ALL)
SELECT repo, event_type, number, opened_at, closed_at, (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS hours_open
FROM (SELECT o.*, min(c.time) AS closed_at FROM opened o LEFT JOIN items c
      ON c.action = 'closed' AND (c.repo, c.event_type, c.number) = (o.repo, o.event_type, o.number)
         AND c.time BETWEEN opened_at AND opened_at + INTERVAL 90 DAY GROUP BY ALL)
"""
STAR_TO_MERGE_PATHS_SQL = f"""
WITH pulls AS (SELECT * FROM ({_ITEMS}) WHERE event_type = 'PullRequestEvent'),
stars AS (SELECT actor, repo, min(time) AS starred_at FROM activity_events
          WHERE event_type = 'WatchEvent' AND repo <> '' GROUP BY ALL),
forks AS (SELECT actor, repo, min(time) AS forked_at FROM stars JOIN activity_events USING (actor, repo)
          WHERE event_type = 'ForkEvent' AND time >= starred_at GROUP BY ALL),
opened AS (SELECT actor, repo, number, time AS moment FROM forks JOIN pulls USING (actor, repo)
           WHERE action = 'opened' AND time >= forked_at)
SELECT actor, repo, starred_at, forked_at,
       (SELECT min(moment) FROM opened o WHERE (o.actor, o.repo) = (s.actor, s.repo)) AS opened_at,
       (SELECT min(m.time) FROM opened o JOIN pulls m ON m.repo = o.repo AND m.number = o.number
        WHERE (o.actor, o.repo) = (s.actor, s.repo) AND m.action = 'closed' AND m.merged AND m.time >= o.moment) AS merged_at
FROM stars s LEFT JOIN forks USING (actor, repo)
"""

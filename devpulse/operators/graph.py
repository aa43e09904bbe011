"""Developer networks: actors linked through the repositories they touch, and repositories
through their actors.

In the actor graph hub repositories (more than ``max_actors`` distinct actors, or the unnamed
repo '') are left out of the graph, which bounds the pairs any one
repository contributes to ``max_actors * (max_actors - 1) / 2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.components import connected_components


def actor_repo_edges(events: DataFrame, max_actors: int = 100) -> DataFrame:
    """Distinct (actor, repo) pairs of counting repositories."""
    pairs = events.where(F.col("repo") != "").select("actor", "repo").distinct()
    sizes = pairs.groupBy("repo").agg(F.count(F.lit(1)).alias("n_actors"))
    counting = sizes.where(F.col("n_actors") <= max_actors).select("repo")
    return pairs.join(counting, "repo", "left_semi")


def shared_repo_developers(events: DataFrame, max_actors: int = 100, min_shared: int = 2) -> DataFrame:
    """Pairs (actor_a < actor_b in byte order) sharing at least ``min_shared``
    counting repositories."""
    edges = actor_repo_edges(events, max_actors)
    a = edges.select("repo", F.col("actor").alias("actor_a"))
    b = edges.select("repo", F.col("actor").alias("actor_b"))
    return (
        a.join(b, "repo")
        .where(F.col("actor_a") < F.col("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(F.count(F.lit(1)).alias("shared_repos"))
        .where(F.col("shared_repos") >= min_shared)
    )


def developer_components(events: DataFrame, max_actors: int = 100) -> DataFrame:
    """Connected components of the actor-repository graph.

    component is the least actor login of the component (byte order); size its
    number of actors.  Each repository links its actors to the least of them, which
    joins the same actors as the full graph with one edge per actor and repository.
    """
    edges = actor_repo_edges(events, max_actors)
    hubs = edges.groupBy("repo").agg(F.min("actor").alias("hub"))
    parts = connected_components(edges.join(hubs, "repo").select("actor", "hub"))
    labels = (
        events.select("actor")
        .distinct()
        .join(parts, F.col("actor").eqNullSafe(F.col("node")), "left")
        .select("actor", F.coalesce("component", "actor").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("actor", "component", "size")


def similar_repos(events: DataFrame, min_similarity: float = 0.25, min_actors: int = 5) -> DataFrame:
    """Pairs of repositories (repo_a < repo_b in byte order) whose shared actors are at least
    ``min_similarity`` of all actors on either; hubs take part.  Every pair is found.

    Two sets that similar must share one of their rarer members: of a repository's n actors,
    the commonest ceil(min_similarity * n) - 1 can be left out of the search.  These are the
    bots and celebrities that would otherwise pair everything with everything.  The rarest
    actor that a pair shares must also leave enough commoner ones on both sides to share.
    The pairs found are then counted exactly, from the smaller repository's actors.  Numbers
    stand for the names until then."""
    members = events.where("repo != ''").select("actor", "repo").distinct().checkpoint()
    number = F.monotonically_increasing_id()
    sizes = members.groupBy("repo").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_actors).withColumn("id", number).checkpoint()
    counting = members.join(sizes, "repo")
    spread = counting.groupBy("actor").agg(F.count(F.lit(1)).alias("n_repos")).withColumn("member", number).checkpoint()
    ranked = counting.join(spread, "actor").select("member", "id", "n", "n_repos").checkpoint()
    # Actors are ranked by classes of equal spread, so that no repository has to be sorted.
    by_spread = Window.partitionBy("id").orderBy("n_repos").rowsBetween(Window.unboundedPreceding, -1)
    classes = ranked.groupBy("id", "n_repos").agg(F.count(F.lit(1)).alias("own"), F.first("n").alias("size"))
    left = F.col("size") - F.coalesce(F.sum("own").over(by_spread), F.lit(0))
    wanted = classes.withColumn("left", left).where(F.col("left") >= F.ceil(F.col("size") * min_similarity - 1e-9))
    keys = ranked.join(wanted.select("id", "n_repos", "left"), ["id", "n_repos"])

    small, large = (keys.select("member", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n", "left")]) for side in ("small", "large"))
    smaller_first = F.struct("small_n", "small_id") < F.struct("large_n", "large_id")
    near_size = F.col("small_n") >= F.col("large_n") * min_similarity
    needed = (F.col("small_n") + F.col("large_n")) * (min_similarity / (1 + min_similarity)) - 1e-6
    enough_left = (F.col("small_left") >= needed) & (F.col("large_left") >= needed)
    pairs = small.join(large, "member").where(smaller_first & near_size & enough_left).select("small_id", "large_id", "small_n", "large_n").distinct()

    own, other = (ranked.select("member", F.col("id").alias(f"{side}_id")) for side in ("small", "large"))
    shared = (
        pairs.join(own, "small_id")
        .join(other, ["member", "large_id"])
        .groupBy("small_id", "large_id", "small_n", "large_n")
        .agg(F.count(F.lit(1)).alias("shared_actors"))
    )
    similarity = F.col("shared_actors") / (F.col("small_n") + F.col("large_n") - F.col("shared_actors"))
    found = shared.withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity)
    for side in ("small", "large"):
        found = found.join(sizes.select(F.col("id").alias(f"{side}_id"), F.col("repo").alias(f"{side}_repo")), f"{side}_id")
    return found.select(
        F.least("small_repo", "large_repo").alias("repo_a"), F.greatest("small_repo", "large_repo").alias("repo_b"), "shared_actors", "similarity"
    )


# Expected-result SQL (DuckDB) over a view named activity_events (max_actors 100, min_shared 2).
SHARED_REPO_DEVELOPERS_SQL = """
WITH pairs AS (SELECT DISTINCT actor, repo FROM activity_events WHERE repo <> ''),
counting AS (SELECT repo FROM pairs GROUP BY repo HAVING count(*) <= 100),
edges AS (SELECT * FROM pairs WHERE repo IN (SELECT repo FROM counting))
SELECT a.actor AS actor_a, b.actor AS actor_b, count(*)::BIGINT AS shared_repos
FROM edges a JOIN edges b ON a.repo = b.repo AND a.actor < b.actor
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIMILAR_REPOS_SQL = """
WITH pairs AS (SELECT DISTINCT actor, repo FROM activity_events WHERE repo <> ''),
sizes AS (SELECT repo, count(*) AS n FROM pairs GROUP BY repo HAVING count(*) >= 5),
shared AS (SELECT a.repo AS repo_a, b.repo AS repo_b, count(*)::BIGINT AS shared_actors
           FROM pairs a JOIN pairs b ON a.actor = b.actor AND a.repo < b.repo GROUP BY ALL),
found AS (SELECT shared.*, shared_actors / (a.n + b.n - shared_actors) AS similarity
          FROM shared JOIN sizes a ON a.repo = repo_a JOIN sizes b ON b.repo = repo_b)
SELECT * FROM found WHERE similarity >= 0.25
"""
SIMILAR_REPOS_LOW_SQL = SIMILAR_REPOS_SQL.replace(">= 0.25", ">= 0.1")

"""Scores that spread over the graph of actors and repositories.

Both jobs here ask for the fixed point of ``x = A x + b`` on such a graph: a node's score
depends on the scores of its neighbours.  Actors and repositories alternate, so one
step from one side to the other and back is a join and a sum each way, and its
eigenvalues are known to lie between zero and a bound.  Chebyshev's iteration uses that
bound to reach a given accuracy in a number of steps that is known in advance and does
not depend on the size of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.rhythm import known_countries

# Chance that the walker follows a link instead of jumping anywhere.
FOLLOW = 0.85
# Countries whose scores share a row.
BLOCK = 32


def _fixed_point(step: Callable[[DataFrame], DataFrame], start: DataFrame, keys: list[str], bound: float, accuracy: float) -> DataFrame:
    """The solution x of ``x = step(x)`` as rows of ``keys`` and ``value``.

    ``start`` is a frame of that form; the linear part of ``step`` has its eigenvalues
    between 0 and ``bound``.  Absent rows count as zero."""
    weight, spread = 2 / (2 - bound), bound / (2 - bound)
    rate = spread / (1 + math.sqrt(1 - spread**2))
    state = start.select(*keys, "value", F.lit(0.0).alias("before"))
    factor = 1.0
    for turn in range(math.ceil(math.log(accuracy) / math.log(rate)) + 1):
        if turn:
            factor = 1 / (1 - spread**2 / 2) if turn == 1 else 1 / (1 - spread**2 * factor / 4)
        moved = step(state.select(*keys, "value")).select(*keys, (F.col("value") * factor * weight).alias("next"), F.lit(0.0).alias("value"))
        own = F.col("value") * (factor * (1 - weight)) + F.col("before") * (1 - factor)
        held = state.select(*keys, own.alias("next"), "value")
        # Each turn reads its state twice, so it is computed once and kept.
        state = held.union(moved).groupBy(*keys).agg(F.sum("next").alias("value"), F.sum("value").alias("before")).checkpoint()
    return state.select(*keys, "value")


def repo_influence(events: DataFrame, accuracy: float = 1e-10) -> DataFrame:
    """Per repository: the share of its steps that an endless walk over actors and repositories
    spends on it, and its number of actors.

    The walker follows its node's links in proportion to their events, and now and then jumps
    to any node."""
    links = events.where("repo != ''").groupBy("actor", "repo").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    of_actor = links.groupBy("actor").agg(F.sum("weight").alias("actor_weight"))
    of_repo = links.groupBy("repo").agg(F.sum("weight").alias("repo_weight"), F.count(F.lit(1)).alias("actors")).checkpoint()
    nodes = of_actor.count() + of_repo.count()
    if not nodes:
        return of_repo.select("repo", F.lit(0.0).alias("influence"), "actors")
    shares = links.join(of_actor, "actor").join(of_repo, "repo").select(
        "actor", "repo", (F.col("weight") / F.col("actor_weight")).alias("to_repo"), (F.col("weight") / F.col("repo_weight")).alias("to_actor")
    ).checkpoint()
    jump = (1 - FOLLOW) / nodes

    def step(repos: DataFrame) -> DataFrame:
        on_actors = shares.join(repos, "repo").groupBy("actor").agg((jump + FOLLOW * F.sum(F.col("value") * F.col("to_actor"))).alias("value"))
        return shares.join(on_actors, "actor").groupBy("repo").agg((jump + FOLLOW * F.sum(F.col("value") * F.col("to_repo"))).alias("value"))

    start = of_repo.select("repo", F.lit(1 / nodes).alias("value"))
    influence = _fixed_point(step, start, ["repo"], FOLLOW**2, accuracy)
    return influence.join(of_repo, "repo").select("repo", F.col("value").alias("influence"), "actors")


def _series(bound: float, accuracy: float) -> list[float]:
    """Coefficients c such that ``sum(c[k] * t**k)`` is ``1 / (1 - t)`` within ``accuracy`` for all
    t from 0 to ``bound``, by interpolation at Chebyshev's points."""
    spread = bound / (2 - bound)
    rate = spread / (1 + math.sqrt(1 - spread**2))
    degree = math.ceil(math.log(accuracy) / math.log(rate))
    fitted = Chebyshev.interpolate(lambda t: 1 / (1 - t), degree, domain=[0, bound])
    return fitted.convert(kind=Polynomial, domain=[-1, 1], window=[-1, 1]).coef.tolist()


def actor_country_from_collaborators(events: DataFrame, least_score: float = 1e-4, accuracy: float = 1e-13) -> DataFrame:
    """Per actor without a known country: the likeliest one and its score.

    For each country, its known actors score one, known actors of other countries zero, and
    every other actor and repository half the mean of its neighbours.  Scores within a
    millionth of the greatest count as equal, and the least name wins.  Below ``least_score``
    there is no answer.

    What known actors give spreads in turns, from repositories to the other actors and back.
    The scores are a weighted sum over all turns, added up from the last one to the first, so
    that only one set of scores moves.  A row holds a node's scores for up to ``BLOCK`` countries."""
    links = events.where("repo != ''").select("actor", "repo").distinct()
    known = known_countries(events).withColumnRenamed("known_country", "country").checkpoint()
    # One row per country, the least name first.
    place = F.row_number().over(Window.orderBy("country")) - 1
    countries = known.select("country").distinct().select("country", place.alias("place")).checkpoint()
    blocks = max(1, math.ceil(countries.count() / BLOCK))
    located = links.join(known.join(F.broadcast(countries), "country"), "actor", "left").checkpoint()

    # Numbers stand for the names while scores move.
    open_links = located.where("country IS NULL")
    actors = open_links.groupBy("actor").agg(F.count(F.lit(1)).alias("actor_links")).withColumn("a", F.monotonically_increasing_id()).checkpoint()
    repos = (
        located.groupBy("repo")
        .agg(F.count(F.lit(1)).alias("repo_links"), F.count_if(F.col("country").isNull()).alias("open"))
        .where("open > 0")
        .select("repo", "repo_links", F.monotonically_increasing_id().alias("r"))
        .checkpoint()
    )
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    shares = open_links.join(actors, "actor").join(repos, "repo").select(
        "a", "r", every_block, (0.5 / F.col("actor_links")).alias("to_actor"), (0.5 / F.col("repo_links")).alias("to_repo")
    ).checkpoint()
    values = [f"v{i}" for i in range(BLOCK if blocks > 1 else max(1, countries.count()))]

    def total(column: Callable[[str], Column]) -> list[Column]:
        return [F.sum(column(v)).alias(v) for v in values]

    slot = F.col("place") % BLOCK
    given = (
        located.where("country IS NOT NULL")
        .join(repos, "repo")
        .groupBy("r", F.floor(F.col("place") / BLOCK).cast("int").alias("block"))
        .agg(*[F.sum(F.when(slot == i, 0.5 / F.col("repo_links")).otherwise(0.0)).alias(v) for i, v in enumerate(values)])
        .checkpoint()
    )
    scores = None
    for weight in reversed(_series(0.25, accuracy)):
        on_repos = given.select("r", "block", *[(F.col(v) * weight).alias(v) for v in values])
        if scores is not None:
            passed = shares.join(scores, ["a", "block"]).select("r", "block", *[(F.col(v) * F.col("to_repo")).alias(v) for v in values])
            on_repos = on_repos.union(passed).groupBy("r", "block").agg(*total(F.col))
        # Each turn is computed once and kept.
        scores = shares.join(on_repos, ["r", "block"]).groupBy("a", "block").agg(*total(lambda v: F.col(v) * F.col("to_actor"))).checkpoint()

    leading = F.greatest(*values, F.lit(0.0))
    near = (
        scores.withColumn("leading", leading)
        .select("a", "block", "leading", F.posexplode(F.array(*values)).alias("slot", "value"))
        .where((F.col("value") >= least_score * 0.999999) & (F.col("value") >= 0.999999 * F.col("leading")))
        .select("a", (F.col("block") * BLOCK + F.col("slot")).alias("place"), "value")
        .checkpoint()
    )
    greatest = near.groupBy("a").agg(F.max("value").alias("greatest")).where(F.col("greatest") >= least_score)
    best = (
        near.join(greatest, "a")
        .where(F.col("value") >= 0.999999 * F.col("greatest"))
        .groupBy("a")
        .agg(F.min(F.struct("place", "value")).alias("best"))
        .select("a", "best.*")
        .join(F.broadcast(countries), "place")
        .join(actors, "a")
        .select("actor", "country", "value")
    )
    unknown = events.select("actor").distinct().join(known, "actor", "left_anti")
    return unknown.join(best, "actor", "left").select("actor", "country", F.coalesce("value", F.lit(0.0)).alias("score"))

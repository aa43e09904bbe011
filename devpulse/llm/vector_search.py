"""Nearest neighbours by cosine with vantage-point trees.

The vectors are dealt into shards of bounded size, and a task builds the tree of one
shard: each node splits its vectors by their distance to a vantage point.  Queries
visit the side they lie on first.  By the triangle inequality the other side can hold
a nearer vector only if the query is closer to the border than to its worst neighbour
so far.  ``relax`` multiplies the distance to the border in that test: above one,
more sides are passed over and neighbours can be missed; one restores exact search.

Every shard answers every query, in blocks of queries of bounded size, and the best
of all shards remain.

Vectors that are null, zero, or hold null or non-finite components take no part.
Vectors of different lengths are never compared.  Rows that repeat a vec_id are one
vector.  Equal scores go to the smaller vec_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEAF = 256
_SLACK = 1e-7


class VantageTree:
    """A tree over the rows of ``vectors``, which have length one."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray) -> None:
        self.rows, self.inner, self.outer = rows, None, None
        if len(rows) <= _LEAF:
            return
        self.point = vectors[rows[0]]
        away = distances(vectors[rows], self.point[None])[:, 0]
        half = len(rows) // 2
        order = np.argpartition(away, half)
        self.border = float(away[order[half]])
        # Vectors at the border itself, such as copies, may lie on both sides.
        inside = np.zeros(len(rows), bool)
        inside[order[:half]] = True
        self.inner, self.outer = VantageTree(vectors, rows[inside]), VantageTree(vectors, rows[~inside])


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # einsum sums every pair in the same order, so that copies get equal scores.
    return np.einsum("id,jd->ij", a, b)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Search:
    """The ``k`` nearest vectors of a shard for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> None:
        self.ids, self.vectors, self.norms = ids, vectors, np.sqrt((vectors**2).sum(axis=1))
        self.query_ids, self.queries, self.query_norms = query_ids, queries, np.sqrt((queries**2).sum(axis=1))
        self.relax = relax
        self.units, self.query_units = vectors / self.norms[:, None], queries / self.query_norms[:, None]
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(queries), k), -np.inf)
        self.visit(VantageTree(self.units, np.arange(len(ids))), np.arange(len(queries)))

    def visit(self, tree: VantageTree, active: np.ndarray) -> None:
        if not len(active):
            return
        if tree.inner is None:
            for at in range(0, len(active), 1024):
                self.compare(tree.rows, active[at : at + 1024])
            return
        away = distances(self.query_units[active], tree.point[None])[:, 0] - tree.border
        for near, far, own in ((tree.inner, tree.outer, away <= 0), (tree.outer, tree.inner, away > 0)):
            queries = active[own]
            self.visit(near, queries)
            worst = np.sqrt(np.maximum(2 - 2 * self.scores[queries, -1], 0))
            self.visit(far, queries[self.relax * np.abs(away[own]) <= worst + _SLACK])

    def compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        scores = cosines(self.queries[active], self.vectors[rows]) / (self.query_norms[active, None] * self.norms[rows])
        scores[self.query_ids[active, None] == self.ids[rows]] = -np.inf
        ids = np.concatenate((self.found[active], np.broadcast_to(self.ids[rows], scores.shape)), axis=1)
        scores = np.concatenate((self.scores[active], scores), axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.found.shape[1]]
        self.found[active] = np.take_along_axis(ids, best, axis=1)
        self.scores[active] = np.take_along_axis(scores, best, axis=1)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, each id once."""
    ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
    column = table["embedding"].combine_chunks()
    return ids, column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)[first]


def usable(vector: Column) -> Column:
    """Whether the vector has a direction: finite, complete and not zero."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    shard_rows: int = 10_000,
    block_rows: int = 5_000,
) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for each row of ``queries``, itself left
    out: query_id, rank (from 1), vec_id and score.  Both have vec_id and embedding."""
    points, asked = (
        x.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        for x in (embeddings, queries)
    )
    shards = max(1, -(-embeddings.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(
            "*",
            F.size("embedding").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
        )

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not points.num_rows or not asked.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        found = Search(*_matrix(points), *_matrix(asked), k, relax)
        real = np.isfinite(found.scores)
        owners = np.broadcast_to(found.query_ids[:, None], real.shape)
        return pa.table([owners[real], found.found[real], found.scores[real]], names)

    keys = ["width", "shard", "block"]
    near = (
        dealt(points, "shard", shards, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id", "score")))
    return (
        near.groupBy("query_id")
        .agg(F.slice(order, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )

"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are scaled to whole numbers, so scores are exact inner products and do not
depend on the order of addition.  Anchors and candidates are dealt into blocks of
bounded size, and a task multiplies one block of anchors with one of candidates.  The
product follows Strassen's recursion: seven products of half-size tiles instead of
eight, padded with zeros where a side is odd.

Two passes share this product.  The first keeps the best positives of every anchor, the
second the best negatives within a window below each positive's score.  Both keep short
lists per anchor that merge across tiles and blocks, so no list grows with the data.

Rows with a null id, label or vector, with null or non-finite components, or with a
component beyond ``LIMIT`` after scaling take no part.  Of rows that share an id the one
with the least label and vector counts.  Vectors of different lengths are never
compared.  Higher scores come first, ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.whitening import is_complete

#: Scaled components up to this size keep a hundredfold score within 64 bits.
LIMIT = 1 << 20
_LEAF = 32
_TILE = 4096
_NONE = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Doubles multiply faster and are exact as long as no sum can pass 2**53.
    if int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two matrices of 64-bit whole numbers."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= _LEAF:
        return _leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = (rows + 1) // 2, (inner + 1) // 2, (columns + 1) // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    whole = np.empty((2 * r, 2 * c), np.int64)
    whole[:r, :c], whole[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    whole[r:, :c], whole[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return whole[:rows, :columns]


class BestLists:
    """The best few (score, id) of every row, merged from any number of tiles."""

    def __init__(self, rows: int, size: int) -> None:
        self.scores = np.full((rows, size), _NONE)
        self.ids = np.full((rows, size), np.iinfo(np.int64).max)

    def merge(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores for ``rows``, whose columns belong to rising ``ids``;
        ``_NONE`` marks what does not count.  The tile is used up."""
        size, every = self.scores.shape[1], np.arange(len(scores))
        merged, owners = [self.scores[rows]], [self.ids[rows]]
        for _ in range(min(size, scores.shape[1])):
            best = scores.argmax(axis=1)  # the first of equal ones, so the smallest id
            merged.append(scores[every, best][:, None])
            owners.append(ids[best][:, None])
            scores[every, best] = _NONE
        merged, owners = np.concatenate(merged, axis=1), np.concatenate(owners, axis=1)
        # The complement reverses the order and, unlike the negative, has no overflow.
        order = np.lexsort((owners, ~merged), axis=1)[:, :size]
        self.scores[rows] = np.take_along_axis(merged, order, axis=1)
        self.ids[rows] = np.take_along_axis(owners, order, axis=1)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number, id and score of everything listed."""
        rows, places = np.nonzero(self.scores > _NONE)
        return rows, self.ids[rows, places], self.scores[rows, places]


def scaled_rows(embeddings: DataFrame, scale: int) -> DataFrame:
    """Usable rows as vec_id, label and whole-number vector, each id once."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    inside = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LIMIT)
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    return (
        embeddings.where(named & is_complete(F.col("embedding")) & inside)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.label", "row.vector")
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _tiles(points: pa.Table, asked: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """The scores of all anchors against all candidates, in tiles of bounded size: rows of
    anchors, ids of candidates, whether their labels are equal, and the scores."""
    if not points.num_rows or not asked.num_rows:
        return
    points = points.sort_by("vec_id")
    ids, labels, vectors = points["vec_id"].to_numpy(), points["label"].to_numpy(), _matrix(points["vector"])
    own, queries = asked["label"].to_numpy(), _matrix(asked["vector"])
    for a in range(0, len(own), _TILE // 4):
        rows = slice(a, a + _TILE // 4)
        for b in range(0, len(ids), _TILE):
            columns = slice(b, b + _TILE)
            yield rows, ids[columns], own[rows, None] == labels[columns], multiply(queries[rows], vectors[columns].T)


def _first(rows: DataFrame, keys: list[str], score: str, owner: str, size: int) -> DataFrame:
    """The best ``size`` rows per key with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), owner)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = 20_000,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` (other rows of its label), the best
    ``negatives`` (rows of another label) that score within ``window`` percent of the positive.

    ``anchors`` names the rows of ``embeddings`` to start from by vec_id.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; a positive
    without a negative in its window gives no row."""
    points = scaled_rows(embeddings, scale).withColumn("width", F.size("vector")).checkpoint()
    named = anchors.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    asked = points.join(named, "vec_id", "left_semi").checkpoint()
    shards, blocks = (max(1, -(-rows.count() // block_rows)) for rows in (points, asked))
    cell = ["width", "shard", "block"]

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        home = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        return rows.withColumn(own, home).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    def matched(asked: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        candidates = dealt(points, "shard", shards, "block", blocks).groupBy(*cell)
        return candidates.cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*cell)).applyInArrow(find, schema)

    def find_positives(points: pa.Table, asked: pa.Table) -> pa.Table:
        names = asked["vec_id"].to_numpy()
        best = BestLists(len(names), positives)
        for rows, ids, alike, scores in _tiles(points, asked):
            best.merge(rows, np.where(alike & (ids != names[rows, None]), scores, _NONE), ids)
        rows, ids, scores = best.entries()
        return pa.table([names[rows], ids, scores], ["vec_id", "positive_id", "positive_score"])

    def find_negatives(points: pa.Table, asked: pa.Table) -> pa.Table:
        names, chosen = asked["vec_id"].to_numpy(), asked["chosen"].to_pylist()
        best = [BestLists(len(names), negatives) for _ in range(positives)]
        # Missing positives get a score whose window is empty.
        bars = np.array([[p["positive_score"] for p in own] + [-1] * (positives - len(own)) for own in chosen], np.int64).reshape(-1, positives)
        for rows, ids, alike, scores in _tiles(points, asked):
            hundred = np.where(alike, _NONE, 100 * scores)
            for place, lists in enumerate(best):
                low, high = (share * bars[rows, place, None] for share in window)
                lists.merge(rows, np.where((low <= hundred) & (hundred <= high), scores, _NONE), ids)
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        for place, lists in enumerate(best):
            rows, ids, scores = lists.entries()
            owners = np.array([chosen[row][place]["positive_id"] for row in rows], np.int64)
            for column, values in zip(found, (names[rows], owners, bars[rows, place], ids, scores), strict=True):
                column.append(values)
        return pa.table(
            [np.concatenate(column) for column in found],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
        )

    near = matched(asked, find_positives, "vec_id bigint, positive_id bigint, positive_score bigint")
    best = _first(near, ["vec_id"], "positive_score", "positive_id", positives)
    chosen = best.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("chosen"))
    pairs = matched(
        asked.join(chosen, "vec_id").checkpoint(),
        find_negatives,
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    return _first(pairs, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

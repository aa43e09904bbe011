"""Neighbours against a comparison with every vector."""

import math

import numpy as np
from pyspark.sql import functions as F

from devpulse.llm.vector_search import Search, nearest_neighbours


def test_exact_search_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)).round(3)
    vectors[700:1100] = vectors[0]  # a large group of copies
    vectors[1200:1250] = vectors[1] * 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, []), (2100, [0.0] * 8), (2150, [1.0, None] * 4), (2200, [float("nan")] * 8), (2250, [math.inf] * 8), (50, rows[50][1])]
    points = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS shard", "2 AS score")
    got = nearest_neighbours(points, points.where(F.col("vec_id") % 50 == 0), shard_rows=400, block_rows=20).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    norms = np.sqrt((vectors**2).sum(axis=1))
    assert set(found) == set(range(0, 1500, 50))
    for query, hits in found.items():
        scores = np.einsum("d,jd->j", vectors[query], vectors) / (norms[query] * norms)
        best = sorted((-round(s, 12), i) for i, s in enumerate(scores) if i != query)[:5]
        assert [h[1] for h in sorted(hits)] == [i for _, i in best]
        assert [h[0] for h in sorted(hits)] == [1, 2, 3, 4, 5]
        assert np.allclose([h[2] for h in sorted(hits)], [-s for s, _ in best], atol=1e-12)


def test_copies_at_the_border_hide_no_nearer_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 8))
    centres[:, 0] = np.abs(centres[:, 0])
    vectors = centres[np.arange(2000) % 60] + 0.01 * rng.normal(size=(2000, 8))
    vectors[rng.permutation(np.arange(1, 2000))[:1200]] = -vectors[0]  # copies, farthest from the first vector
    ids = np.arange(2000)
    found = Search(ids, vectors, ids, vectors, 5, 1.0)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = units @ units.T
    np.fill_diagonal(scores, -np.inf)
    assert np.allclose(found.scores, -np.sort(-scores, axis=1)[:, :5], atol=1e-12)


def test_relaxed_pruning_keeps_most_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.2 * rng.normal(size=16)).tolist()) for i in range(3000)]
    points = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    asked = points.where(F.col("vec_id") % 50 == 0)
    exact, relaxed = (
        {(r.query_id, r.vec_id) for r in nearest_neighbours(points, asked, relax=x).collect()} for x in (1.0, 1.5)
    )
    assert len(exact & relaxed) >= 0.9 * len(exact)


def test_few_or_no_candidates(spark):
    points = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id bigint, embedding array<double>")
    assert [r.vec_id for r in nearest_neighbours(points, points.where("vec_id = 0")).collect()] == [1]
    assert nearest_neighbours(points.limit(0), points.limit(0)).collect() == []

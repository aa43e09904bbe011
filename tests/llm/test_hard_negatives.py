"""Hard negatives against a plain search, on vectors made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from devpulse.llm import hard_negatives as module
from devpulse.llm.hard_negatives import hard_negatives, multiply

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_products_are_exact():
    random = np.random.default_rng(0)
    for shape in ((1, 1, 1), (33, 65, 127), (70, 40, 300), (90, 90, 90)):
        for size in (100, 1 << 28):
            a, b = random.integers(-size, size, shape[:2]), random.integers(-size, size, shape[1:])
            assert (multiply(a, b) == a @ b).all()


def plain(rows, anchors):
    points = []
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            points.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    found = set()
    for own, label, vector in points:
        if own not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, lab) for i, lab, v in points if i != own)
        for bar, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [(s, i) for s, i, lab in scores if lab != label and -50 * bar <= -100 * s <= -95 * bar]
            found |= {(own, positive, rank + 1, i, -bar, -s) for rank, (s, i) in enumerate(window[:3])}
    return found


def made_up_rows(n):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((n, 40)) / 6 + random.standard_normal(40) / 8).astype(np.float32)
    vectors[n // 2 : n // 2 + n // 5] = vectors[0]  # copies, which tie
    rows = [(i, v, i % 4) for i, v in enumerate(vectors.tolist())]
    rows += [(n, None, 1), (n + 1, [None] * 40, 1), (n + 2, [float("nan")] * 40, 1), (n + 3, vectors[1].tolist(), None), (None, vectors[1].tolist(), 1)]
    return rows


def test_equals_a_plain_search(spark, monkeypatch):
    rows = made_up_rows(300)
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'clash' AS rank", "2 AS width").repartition(3)
    anchors = {i for i, *_ in rows if i is not None and i % 10 == 0}
    want = plain(rows, anchors)
    assert len(want) > 100
    for tile, block in ((4096, 20_000), (16, 70)):
        monkeypatch.setattr(module, "_TILE", tile)
        got = hard_negatives(table, table.where(F.col("vec_id") % 10 == 0), block_rows=block).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_repeated_rows_and_no_rows(spark):
    rows = [r for r in made_up_rows(60) if r[0] is not None]
    table = spark.createDataFrame(rows + rows, SCHEMA)
    got = hard_negatives(table, table.where(F.col("vec_id") % 10 == 0)).collect()
    assert {tuple(r) for r in got} == plain(rows, set(range(0, 60, 10))) and len(got) == len(set(got))
    assert hard_negatives(table.limit(0), table).collect() == []
    assert hard_negatives(table, table.limit(0)).collect() == []

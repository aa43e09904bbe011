"""Whitening against a plain eigenvalue solver, on vectors made up for the tests."""

import numpy as np

from devpulse.llm.whitening import fit_whitening, identity_error, leading_components, whiten


def test_components_equal_a_plain_solver():
    random = np.random.default_rng(0)
    for size in (1, 2, 3, 30, 90):
        spread = random.standard_normal((size, 2 * size)) * np.geomspace(1, 1e-3, size)[:, None]
        matrix = spread @ spread.T
        values, vectors = leading_components(matrix, 32)
        plain = np.linalg.eigvalsh(matrix)[::-1][:32]
        assert np.allclose(values, plain, rtol=1e-9, atol=1e-15 * plain[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * plain[0])


def test_equal_and_missing_eigenvalues():
    matrix = np.diag([3.0, 3, 3, 1, 0, 0])
    values, vectors = leading_components(matrix, 6)
    assert np.allclose(values, [3, 3, 3, 1, 0, 0]) and np.allclose(vectors.T @ vectors, np.eye(6))
    assert np.allclose(leading_components(np.zeros((4, 4)), 2)[0], 0)


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(1)
    vectors = 1e6 + random.standard_normal((500, 12)) @ random.standard_normal((12, 12))
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "'clash' AS i").repartition(4)
    model = fit_whitening(table, 5)
    assert model.moments.rows == 500 and np.allclose(model.moments.covariance, np.cov(vectors.T, bias=True), atol=1e-8)
    whitened = whiten(table, model)
    got = {r.vec_id: r.whitened for r in whitened.collect()}
    assert sorted(got) == list(range(500))
    own = np.array([got[i] for i in range(500)])
    assert np.allclose(np.cov(own.T, bias=True), np.eye(5), atol=1e-9) and identity_error(whitened) < 1e-9


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 6.0])], "vec_id bigint, embedding array<double>")
    assert fit_whitening(same).components.shape == (2, 1)
    flat = fit_whitening(same.where("vec_id = 1"))
    assert flat.components.shape == (2, 0) and whiten(same, flat).first().whitened == []
    assert fit_whitening(same.limit(0)) is None

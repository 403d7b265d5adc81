"""Whitening against eigenvectors of the exact covariance, on small made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowrank.llm import whitening

SCHEMA = "vec_id long, steps array<long>, deviation int"


def fitted(spark, vectors):
    df = spark.createDataFrame([(i, [int(x) for x in v], 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    model = whitening.fit_whitening(df, "steps")
    return model, whitening.whiten(df, "vec_id", "steps", model)


def test_components_are_eigenvectors_and_whiten(spark):
    rng = np.random.default_rng(4)
    vectors = 1_000_000 + np.floor(rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 40).astype(int)
    vectors[5] = vectors[4]
    model, whitened = fitted(spark, vectors)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert np.allclose(np.abs(model.components.T @ axes[:, ::-1]), np.eye(7), atol=1e-9)
    assert model.total_variance == pytest.approx(values.sum())
    assert whitening.identity_error(whitened) < 1e-10
    n, sums = len(vectors), [sum(map(int, column)) for column in vectors.T]
    for row in whitened.collect():
        assert row["deviation"] == sum((n * int(x) - s) ** 2 for x, s in zip(vectors[row["vec_id"]], sums, strict=True))


def test_scatter_is_exact_for_small_and_huge_entries():
    entries = np.array([[1, -3], [1 << 40, 7], [-(1 << 25), 1 << 25], [0, 0]])
    want = [[sum(int(r[i]) * int(r[j]) for r in entries) for j in range(2)] for i in range(2)]
    assert whitening.exact_scatter(entries).tolist() == want


def test_factor_shows_the_rank():
    rng = np.random.default_rng(1)
    thin = rng.normal(size=(9, 4))
    factor = whitening.pivoted_cholesky(thin @ thin.T)
    assert factor.shape == (9, 4) and np.allclose(factor @ factor.T, thin @ thin.T)
    columns = whitening.orthogonal_columns(factor)
    assert np.allclose(columns.T @ columns, np.diag((columns ** 2).sum(axis=0)), atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [[3, 4, 5]], [[3, 4, 5]] * 4])
def test_vectors_without_variance_have_no_components(spark, vectors):
    model, whitened = fitted(spark, vectors)
    assert model.rows == len(vectors) and not len(model.variances)
    assert [(r["deviation"], r["whitened"]) for r in whitened.collect()] == [(0, [])] * len(vectors)
    assert whitening.identity_error(whitened) is None


def test_constant_entries_leave_fewer_components(spark):
    model, whitened = fitted(spark, [[1, 9, 0], [2, 9, 1], [3, 9, 0], [5, 9, 7]])
    assert len(model.variances) == 2 and whitening.identity_error(whitened) < 1e-12
    assert model.total_variance == pytest.approx(float(Fraction(35, 16) + Fraction(136, 16)))


def test_unusable_vectors_are_told(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0]), (5, [])]
    df = spark.createDataFrame(rows, "vec_id long, v array<float>")
    assert [r["vec_id"] for r in df.where(whitening.finite_vector("v")).collect()] == [0]
    assert df.where(whitening.finite_vector(F.col("v"))).count() == 1

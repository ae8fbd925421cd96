"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sirenspark.llm import whitening


def expected(rows):
    """Grid vectors, covariance eigenpairs (falling) and exact deviations of plain lists."""
    x = np.floor(1024 * np.array(rows, float)).astype(np.int64)
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    return x, values[::-1], vectors[:, ::-1], ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)


def collected(df):
    rows = df.collect()
    ids = sorted({r.vec_id for r in rows})
    k = max(r.component for r in rows)
    table = np.zeros((len(ids), k))
    for r in rows:
        table[ids.index(r.vec_id), r.component - 1] = r.whitened
    return rows, table


@pytest.mark.parametrize("dims, flat", [(3, False), (12, False), (12, True), (40, False)])
def test_coordinates_equal_an_eigendecomposition(spark, dims, flat):
    draw = np.random.default_rng(dims)
    vectors = draw.standard_normal((300, dims)) * (1.0 if flat else 0.7 ** np.arange(dims)) + 3
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got, table = collected(whitening.whiten(spark.createDataFrame(data, "vec_id bigint, embedding array<double>").repartition(5)))
    x, values, directions, deviations = expected(vectors)
    k = min(8, dims)
    plain = (x - x.mean(axis=0)) @ directions[:, :k] / np.sqrt(values[:k])
    signs = np.sign((plain * table).sum(axis=0))
    np.testing.assert_allclose(table, plain * signs, atol=1e-9)
    for r in got:
        assert (r.n, int(r.deviation)) == (300, deviations[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-10) and r.identity_error < 1e-9


def test_damaged_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 2.0, 0.5], [0.0, 1.0, 0.5], [3.0, -1.0, 0.5], [1.0, 1.0, 0.5], [1.0, 2.0, 0.5]]
    rows = [*enumerate(good), (4, good[4]), (10, None), (11, []), (12, [1.0, nan, 0.0]), (13, [1.0, None, 0.0]), (14, [1.0, -inf, 0.0]), (15, [1.0, 2.0]), (None, good[0])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id bigint, embedding array<double>, n int, ids string")
    got = whitening.whiten(df).collect()
    assert len(got) == 7 * 2  # the third entry never varies
    assert {r.vec_id for r in got} == {0, 1, 2, 3, 4, None} and {r.n for r in got} == {7}
    assert whitening.whiten(df.limit(0)).count() == whitening.whiten(df.where("vec_id = 1")).count() == 0


def test_deviations_are_exact_beyond_a_long():
    off = np.array([[2 ** 40, -3], [1, 2]])
    assert [int(x) for x in whitening.squared_deviations(off).to_pylist()] == [2 ** 80 + 9, 5]

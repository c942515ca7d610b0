"""Whitened embeddings against a plain eigendecomposition, and the refinement on close eigenvalues."""

import math

import numpy as np
import pytest

from sparkclassify.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>"


def expected(vectors):
    """Mean, components by falling variance and their variances of the distinct fixed-point vectors."""
    fixed = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 256)
    distinct = np.unique(fixed, axis=0)
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return fixed, distinct, values[::-1], turn[:, ::-1]


def test_rows_equal_a_plain_decomposition(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
            if r.embedding is not None and all(v is not None and math.isfinite(v) for v in r.embedding)]
    fixed, distinct, values, turn = expected([r.embedding for r in rows])
    found = {(r.vec_id, r.component): r for r in jobs.whitened_embeddings(spark, folder).collect()}
    assert len(found) == 4 * len({r.vec_id for r in rows})
    n, sums = len(distinct), distinct.sum(axis=0)
    for k in range(4):
        want = (fixed - sums / n) @ turn[:, k] / math.sqrt(values[k])
        got = np.array([found[r.vec_id, k + 1].whitened for r in rows])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-9
        assert math.isclose(found[rows[0].vec_id, k + 1].explained, values[k] / values.sum(), rel_tol=1e-9)
    for r, x in zip(rows, fixed):
        one = found[r.vec_id, 1]
        assert one.n == n and one.deviation == int(((n * x - sums) ** 2).sum()) and one.identity_error < 1e-9


@pytest.mark.parametrize("gaps", [[3, 2, 1, 0], [1, 1, 1, 1], [1, 1e-9, 1e-12, 1e-9], [1e6, 1e-6, 0, 1e-8]])
def test_close_eigenvalues_are_told_apart(gaps):
    random = np.random.default_rng(3)
    basis, _ = np.linalg.qr(random.normal(size=(12, 12)))
    wanted = np.sort(np.concatenate([10 + np.cumsum(gaps), random.uniform(1, 5, 8)]))[::-1]
    a = (basis * wanted) @ basis.T
    a = (a + a.T) / 2
    values, x = whitening.eigenvectors(a)
    x = x.astype(float)
    assert np.abs(x.T @ x - np.eye(12)).max() < 1e-14
    assert np.abs(a @ x - x * values.astype(float)).max() < 1e-14 * wanted[0] * 12
    assert np.allclose(values.astype(float), wanted, rtol=1e-13)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.25]), (2, [0.5, 0.25]), (3, [-1.0, 0.0]), (None, [0.25, 2.0]), (5, None), (6, [None, 1.0]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0]), (10, []), (1, [0.0, 0.0])]
    found = whitening.whiten(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", component int")).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(k, c) for k in (0, 1, 1, 2, 3) for c in (1, 2)][:2] + [
        (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2)]
    assert {r.n for r in found} == {4}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_without_variance_there_are_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(k, [1e12 * k, float(k)]) for k in range(1, 4)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=1).collect()
    assert len(found) == 3 and any(r.deviation is None for r in found)

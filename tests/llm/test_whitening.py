"""Whitening against a direct decomposition of the same covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import whitening


@pytest.mark.parametrize("eigenvalues", [
    np.linspace(1, 9, 40), [5, 5, 5, 1, 1, 0, 0], [1, 0, -1], [3], [2, 2, 2], [0, 0], [1e12, 1, 1e-3], np.r_[1 + np.arange(30) * 1e-9, 7]])
def test_components_diagonalise_a_symmetric_matrix(eigenvalues):
    eigenvalues = np.array(eigenvalues, float)
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2))[0]
    matrix = turn * eigenvalues @ turn.T
    matrix = (matrix + matrix.T) / 2
    found = whitening.components(matrix)
    scale = np.abs(eigenvalues).max() or 1
    assert np.abs(found.T @ found - np.eye(len(eigenvalues))).max() < 1e-13
    assert np.abs(found.T @ matrix @ found - np.diag(np.diag(found.T @ matrix @ found))).max() < 1e-13 * scale
    assert np.allclose(np.sort(np.diag(found.T @ matrix @ found)), np.sort(eigenvalues), atol=1e-13 * scale)


def test_whitened_rows_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    values = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 3
    rows = [(i, [float(v) for v in row], "kept") for i, row in enumerate(values)]
    rows += [(7, rows[7][1], "repeated"), (None, rows[8][1], "no id")]
    odd = [(900, None, "x"), (901, [1.0, None] * 3, "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"),
           (904, [1.0], "other length"), (905, [], "empty")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(3)
    got = whitening.whiten(table.select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x")), most=4)
    got = got.orderBy("vec_id", "component").collect()
    x = np.floor(np.array([r[1] for r in rows]) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    wanted = centred @ vectors / np.sqrt(variances)
    assert len(got) == n * 4 and {r.n for r in got} == {n}
    ids = [r[0] for r in rows]
    for row in got:
        if row.vec_id in (None, 7):
            continue
        at = ids.index(row.vec_id)
        assert row.deviation == ((n * x[at] - sums) ** 2).sum()
        assert abs(row.whitened) == pytest.approx(abs(wanted[at, row.component - 1]), abs=1e-9)
        assert row.explained == pytest.approx(variances[row.component - 1] / variances.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_rows_without_variance_or_without_vectors(spark):
    equal = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    assert [(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.identity_error)
            for r in whitening.whiten(equal).orderBy("vec_id", "component").collect()] == [
        (i, c, 2, 0, None, 0.0) for i in (1, 2) for c in (1, 2)]
    line = equal.union(equal.select("vec_id", F.array(F.lit(7).cast("long"), F.lit(6).cast("long"))))
    got = whitening.whiten(line).where("vec_id = 1").orderBy("component", "whitened").collect()
    assert [(r.component, r.whitened and round(r.whitened, 9)) for r in got] == [(1, -1), (1, 1), (2, None), (2, None)]
    assert whitening.whiten(equal.where("vec_id > 5")).collect() == []

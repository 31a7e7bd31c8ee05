"""Whitening against NumPy on the whole table at once."""

from __future__ import annotations

import numpy as np
import pytest

from kwtopics.llm.whitening import squared_distance, whiten


def check(rows, found, by_copies=True):
    """``rows`` is a list of (id, vector) of one width; ``found`` the operator's rows for them."""
    x = np.array([v for _, v in rows], dtype=object)
    fit = x if by_copies else np.array(sorted({tuple(v) for v in x.tolist()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (x * n - sums).astype(float) / n
    spread = np.cov((fit * n - sums).astype(float).T / n, bias=True)
    variance, axes = np.linalg.eigh(np.atleast_2d(spread))
    got = {}
    for r in found:
        got.setdefault(r["component"], {})[r["vec_id"]] = r
    assert sorted(got) == list(range(1, min(8, (variance > 1e-9).sum()) + 1))
    for c, mine in got.items():
        assert set(mine) == {i for i, _ in rows}
        white = centred @ axes[:, -c] / np.sqrt(variance[-c])
        values = np.array([mine[i]["whitened"] for i, _ in rows])
        assert np.allclose(values, white, atol=1e-6) or np.allclose(values, -white, atol=1e-6)
        for (i, _), own in zip(rows, x, strict=True):
            assert mine[i]["n"] == n
            assert mine[i]["deviation"] == sum(int(v) ** 2 for v in own * n - sums)
            assert mine[i]["explained"] == pytest.approx(variance[-c] / variance.sum(), rel=1e-6)
            assert mine[i]["identity_error"] < 1e-6


@pytest.mark.parametrize("by_copies", [True, False])
def test_equals_one_matrix(spark, by_copies):
    rng = np.random.default_rng(4)
    base = (rng.normal(0, [300, 200, 150, 100, 70, 50, 30, 20, 10, 5], (400, 10)) + 100_000).astype(int).tolist()
    wide = [(i, v) for i, v in enumerate(base + [base[0]] * 200 + base[5:50])]
    narrow = [(1000 + i, v[:2]) for i, v in enumerate(base[:30])]
    odd = [(5000, None), (5001, []), (5002, [1, None]), (None, base[0])]
    table = spark.createDataFrame(wide + narrow + odd, "vec_id long, vector array<long>").selectExpr("*", "1 AS a", "'x' AS copies")
    found = whiten(table, by_copies=by_copies).collect()
    check(wide, [r for r in found if r["vec_id"] < 1000], by_copies)
    check(narrow, [r for r in found if r["vec_id"] >= 1000], by_copies)


def test_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<int>")
    assert whiten(table).count() == 0
    empty = whiten(table.filter("false"))
    assert empty.count() == 0 and empty.columns == whiten(table).columns


def test_sums_of_squares_beyond_64_bits():
    assert squared_distance(np.array([[3_000_000_000, 1], [4_000_000_000, 0]])) == [9_000_000_000_000_000_001, None]

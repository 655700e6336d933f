"""Whitening against eigenvectors and integer sums worked out directly."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skyledger.llm.whitening import leading_components, whiten, whitened_components
from skyledger.session import new_workspace

SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def spectrum(values, seed=0):
    n = len(values)
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((n, n)))
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    [5.0], [3, 2, 1], [1e6, 1, 1e-6, 1e-9], list(range(1, 65)), [2, 2, 2, 1, 1], [7] * 6, [4, 0, 0, 0], [1, 1 + 1e-9, 1 + 2e-9, 3], [5, 4, 4, 4, 3, -2],
    [1e5 * 0.8**k for k in range(100)],
])
def test_components_diagonalise(values):
    a = spectrum(values)
    a = (a + a.T) / 2
    found = leading_components(a, len(a))
    turned = found.T @ a @ found
    size = np.abs(values).max()
    assert np.abs(found.T @ found - np.eye(len(a))).max() < 1e-12
    assert np.abs(turned - np.diag(np.diag(turned))).max() < 1e-12 * size
    assert np.allclose(np.sort(np.diag(turned)), np.sort(values), atol=1e-12 * size)
    first = leading_components(a, 1)
    assert first.shape == (len(a), 1) and (first.T @ a @ first).item() == pytest.approx(max(values), abs=1e-12 * size)


def rows_of(n=400, width=12, seed=1):
    draw = np.random.default_rng(seed)
    x = draw.standard_normal((n, width)) * np.linspace(2, 0.2, width) @ np.linalg.qr(draw.standard_normal((width, width)))[0]
    return [(k, [float(v) for v in row.astype(np.float32)], "i", 3) for k, row in enumerate(x + 0.3)]


def test_whitened_components_equal_direct_ones(spark, tmp_path):
    rows = rows_of()
    rows = [*rows[:5], (2**60 + 1, rows[5][1], "i", 3), (None, rows[6][1], "i", 3), *rows[7:], rows[9]]
    odd = [(900, None, "i", 3), (901, [], "i", 3), (902, [None, *rows[0][1][1:]], "i", 3), (903, [math.nan] * 12, "i", 3), (904, [-math.inf] * 12, "i", 3), (905, [1.0], "i", 3)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_components(spark, str(tmp_path)).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in row[1]] for row in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 8 * n and {r.vec_id for r in found} == {r[0] for r in rows}
    by_id = {(r.vec_id, r.component): r for r in found}
    for c in range(8):
        want = centred @ vectors[:, c] / math.sqrt(values[c])
        got = np.array([by_id[row[0], c + 1].whitened for row in rows])
        assert np.allclose(got, want, atol=1e-9) or np.allclose(got, -want, atol=1e-9)
        assert by_id[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    for row, own in zip(rows, x):
        r = by_id[row[0], 1]
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(own, sums)))
    assert max(r.identity_error for r in found) < 1e-9


def test_tables_without_variance(spark):
    whole = lambda rows: whiten(spark, spark.createDataFrame(rows, SCHEMA), new_workspace(spark, "whitening")).collect()
    assert whole([]) == [] and whole([(1, None, "i", 3)]) == []
    same = whole([(1, [1.0, 2.0], "i", 3)] * 3)
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(3, 0, [], [])] * 3
    # One direction varies, so there is one component.
    line = whole([(k, [float(k), 2.0 * k, 1.0], "i", 3) for k in range(5)])
    assert {len(r.whitened) for r in line} == {1} and line[0].identity_error < 1e-9
    huge = whole([(k, [1e38 * k, 2.0 * k], "i", 3) for k in range(-2, 3)])
    assert len(huge) == 5

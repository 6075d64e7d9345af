"""Whitened embeddings against numpy on the same small rows."""

from __future__ import annotations

import numpy as np
import pytest

from reportkit.llm import whitening
from reportkit.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("rows_a_task", [1024, 1 << 16])
def test_whitening_equals_numpy(spark, scratch, monkeypatch, rows_a_task):
    monkeypatch.setattr(whitening, "ROWS_A_TASK", rows_a_task)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(2500, 12)) @ rng.normal(size=(12, 12)) / 9).astype(np.float32)
    rows = [(int(k), v.tolist(), 1) for k, v in enumerate(vectors)]
    # Made up for this test: a repeated row, and vectors that can't be used.
    rows += [rows[5], (9000, None, 1), (9001, [], 1), (9002, [float("nan")] * 12, 1), (9003, [None] * 12, 1), (9004, [1.0], 1)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    found = whitened_embeddings(spark, scratch).collect()
    used = np.vstack([vectors, vectors[5]]).astype(np.float64)
    x = np.floor(1024 * used).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    signs = {}
    assert len(found) == 8 * n
    for r in found:
        want = expected[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, 1 if r.whitened * want > 0 else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(x.T, bias=True)))


def test_vectors_without_spread_have_no_components(spark):
    flat = [(k, [float(k), 2.0, -2.0 * k], 1) for k in range(9)]
    assert len(whiten(spark.createDataFrame(flat, SCHEMA)).explained) == 1
    for rows in ([], [(1, [1.0, 2.0], 1)] * 3, [(1, None, 1)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)) is None

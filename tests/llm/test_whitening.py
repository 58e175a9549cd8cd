"""Whitened embeddings against a plain computation in exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from suiro.llm import whitening


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: repeated rows, an empty one, one of another length, and entries that can't be used."""
    random = np.random.default_rng(4)
    good = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x")]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows += [(900 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, deviation string"), [r[1] for r in rows[:301]]


def test_whitening_equals_exact_fractions(vectors):
    df, used = vectors
    x = np.floor(np.array(used, np.float64) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    exact = [[Fraction(int((x[:, i] * x[:, j]).sum()), n) - Fraction(int(sums[i]) * int(sums[j]), n * n) for j in range(6)] for i in range(6)]
    values, directions = np.linalg.eigh(np.array(exact, float))
    found = whitening.whiten(df, components=4).collect()
    assert len(found) == 4 * n and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for r in found:
        value, direction = values[-r.component], directions[:, -r.component]
        assert int(r.deviation) == deviation[r.vec_id]
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert abs(r.whitened) == pytest.approx(abs((x[r.vec_id] - sums / n) @ direction) / np.sqrt(value), rel=1e-6, abs=1e-6)


def test_far_values_stay_exact(spark):
    rows = [(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [5.0, 2.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), components=1).collect()
    x = [[int(v * 64) + 1_000_000 for v in vector] for _, vector in rows]
    sums = [sum(column) for column in zip(*x, strict=True)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i + 1: sum((3 * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for i, row in enumerate(x)
    }


def test_tables_without_variance_have_no_components(vectors, spark):
    df, _ = vectors
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.5])] * 3, "vec_id bigint, embedding array<float>")).count() == 0

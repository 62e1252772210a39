"""Nearest vectors against comparing all pairs: exact in one cell, with measured recall in many."""

from __future__ import annotations

import numpy as np
import pytest

from shelfspark.operators import neighbours

SCHEMA = "id long, embedding array<double>"


def compared_one_by_one(vectors, most=10):
    """id -> similarities to all others of equal length, the highest first, and the value of each."""
    out = {}
    for i, v in vectors.items():
        alike = {j: float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)) for j, w in vectors.items() if j != i and len(v) == len(w)}
        if alike:
            out[i] = alike
    return out


def check(found, vectors, most=10):
    """The laws of every result; returns the share of true neighbours."""
    expected, got = compared_one_by_one(vectors), {}
    for row in found.orderBy("id", "rank").collect():
        got.setdefault(row.id, []).append(row)
    assert got.keys() == expected.keys()
    true = rows = 0
    for i, near in got.items():
        values = sorted(expected[i].values(), reverse=True)[:most]
        assert [r.rank for r in near] == list(range(1, len(values) + 1)) and len({r.other_id for r in near}) == len(near)
        assert all(abs(r.similarity - expected[i][r.other_id]) < 1e-12 for r in near)
        assert all(a.similarity >= b.similarity for a, b in zip(near, near[1:]))
        rows += len(near)
        true += sum(r.similarity >= values[-1] - 1e-12 for r in near)
    return true / rows


def test_odd_vectors_and_lengths(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6) for i in range(40)} | {50 + i: rng.normal(size=3) for i in range(4)} | {60: np.ones(2), 61: 1e200 * np.ones(6), 62: 1e-200 * np.ones(6)}
    vectors |= {70: vectors[3], 71: 5 * vectors[3]}
    odd = [(100, None), (101, []), (102, [0.0] * 6), (103, [1.0, None, 0.0]), (104, [float("nan")] * 6), (105, [float("inf")] + [1.0] * 5)]
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()] + odd, SCHEMA)
    scaled = {i: v / np.abs(v).max() for i, v in vectors.items()}
    assert check(neighbours.nearest_neighbours(rows), scaled) == 1
    assert neighbours.nearest_neighbours(rows.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 5.0], ids=["in clusters", "evenly spread"])
def test_many_cells_find_nine_of_ten(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "VISITORS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    # A third of all vectors lie around one centre.
    near = [0 if i % 3 == 0 else i % 12 for i in range(1500)]
    vectors = {i: centres[c] + spread * rng.normal(size=16) for i, c in enumerate(near)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], SCHEMA)
    assert check(neighbours.nearest_neighbours(rows, cell_size=60), vectors) >= 0.9


def test_similarities_held_at_once_do_not_grow_with_the_cells():
    for others in (1, 4096, 10 * neighbours.SIMILARITIES):
        parts = list(neighbours.in_steps(np.arange(5000), others))
        assert np.concatenate(parts).tolist() == list(range(5000))
        assert all(len(part) == 1 or len(part) * others <= neighbours.SIMILARITIES for part in parts)

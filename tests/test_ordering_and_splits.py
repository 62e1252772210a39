"""Distributed numbering, folds and negative sampling hold their laws."""

from __future__ import annotations

import random

from shelfspark.operators.ordering import sequence, sequence_within


def test_sequence_over_many_buckets_equals_python_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 30), f"id{i:04d}") for i in range(700)]
    df = spark.createDataFrame(rows, "n long, id string")
    out = sequence(df, [("n", False), ("id", False)], sums=["n"], rows_per_bucket=50)
    got = sorted((r["seq"], r["id"], r["cum_n"]) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (-r[0], tuple(-ord(c) for c in r[1])))
    acc, want = 0, []
    for i, (n, ident) in enumerate(ordered, 1):
        acc += n
        want.append((i, ident, acc))
    assert got == want


def test_sequence_within_a_dominant_group(spark):
    rows = [("big" if i % 10 else f"g{i % 7}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long")
    out = sequence_within(df, ["g"], [("k", True)], rows_per_bucket=40).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["k"], r["seq"]))
    for pairs in by_group.values():
        pairs.sort()
        assert [s for _, s in pairs] == list(range(1, len(pairs) + 1))

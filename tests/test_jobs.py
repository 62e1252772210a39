"""Whole jobs: task outcomes, keyword accuracy, and what the model switches change."""

from __future__ import annotations

from collections import defaultdict

import pytest
from shelfspark.plans import category


def test_keyword_accuracy_equals_a_plain_count(spark, small_dir):
    hits = defaultdict(list)
    for row in category.keyword_outcomes(spark, small_dir).collect():
        hits[row.category].append(row.truth == row.predicted)
    every = [hit for found in hits.values() for hit in found]
    got = {r.genre: (r.n, r.correct, r.accuracy) for r in category.accuracy_job(spark, small_dir).collect()}
    assert got == {g: (len(h), sum(h), pytest.approx(sum(h) / len(h))) for g, h in [*hits.items(), ("all", every)]}
    balanced = category.balanced_accuracy_job(spark, small_dir).first()
    assert balanced.n == len(every)
    assert balanced.balanced_accuracy == pytest.approx(sum(sum(h) / len(h) for h in hits.values()) / len(hits))

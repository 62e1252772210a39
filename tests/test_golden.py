"""Small hand-computed cases: ties, cold keys, repeats, zero ratings, clipping."""

from __future__ import annotations

import datetime as dt

import pytest
from shelfspark.plans.reports import late_arrival_report

# Fourteen ratings with global mean 3.0; (u3, b2) twice, one zero, everyone has b1.
GOLDEN = [
    ("u1", "b1", 5), ("u1", "b2", 3), ("u1", "b5", 1),
    ("u2", "b1", 4), ("u2", "b3", 0), ("u2", "b5", 5), ("u2", "b6", 2),
    ("u3", "b1", 2), ("u3", "b2", 1), ("u3", "b2", 3), ("u3", "b3", 4),
    ("u4", "b1", 4), ("u4", "b3", 3), ("u4", "b4", 5),
]


@pytest.fixture()
def train(spark):
    return spark.createDataFrame(GOLDEN, "user_id string, item_id string, rating int")


def test_late_arrival_days_at_month_boundaries(spark):
    utc = dt.timezone.utc
    rows = [
        (1, dt.datetime(2010, 1, 31, 23, 59, 59, tzinfo=utc)),  # file 1 is February 2010: one day late
        (1, dt.datetime(2010, 2, 1, 0, 0, 0, tzinfo=utc)),  # first instant of the month: on time
        (1, None),
        (0, dt.datetime(2009, 12, 1, 12, 0, tzinfo=utc)),  # 31 days before January 2010
        (0, dt.datetime(2009, 12, 31, tzinfo=utc)),
        (2, dt.datetime(2010, 3, 15, tzinfo=utc)),
    ]
    raw = spark.createDataFrame(rows, "file_no int, rated_at timestamp")
    got = {r["file_no"]: tuple(r)[1:] for r in late_arrival_report(raw).collect()}
    assert got == {0: (2, 2, 2, 31, 16.0), 1: (3, 2, 1, 1, 1.0), 2: (1, 1, 0, None, None)}

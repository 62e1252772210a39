"""What came before a row, when one user or book has most rows and they span many range buckets."""

from __future__ import annotations

import datetime as dt
import random

from shelfspark.operators import charts
from shelfspark.operators.events import previous_other_event

START = dt.datetime(2024, 1, 1)


def test_busy_user_with_ties_and_long_runs_of_one_type(spark):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        user = 7 if i % 2 else rng.randrange(5)
        # Long runs of views, and few times, so that many rows share one.
        kind = "view" if rng.random() < 0.9 else rng.choice(["click", "error", "View"])
        rows.append((i, START + dt.timedelta(minutes=rng.randrange(400)), user, kind))
    odd = [(1, None, 7, "view"), (2, START, None, "view"), (3, START, 7, None), rows[5], rows[5], (None, START, 99, "view")]
    events = spark.createDataFrame(rows + odd, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    expected = []
    known = [row for row in rows + odd if None not in row[1:]]
    for event_id, ts, user, kind in known:
        earlier = [(-(t - START).total_seconds(), k, t) for _, t, u, k in known if u == user and t < ts and k != kind]
        _, prev_type, prev_ts = min(earlier, default=(None, None, None))
        expected.append((event_id, user, ts, kind, prev_type, prev_ts))
    found = previous_other_event(events, rows_per_bucket=50).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_chart_runs_of_unequal_length(spark):
    # Made up: book "a" leads from November to March and again in May, "b" in April only.
    monthly = [("a", m, 5) for m in ("2020-11-01", "2020-12-01", "2021-01-01", "2021-02-01", "2021-03-01", "2021-05-01")]
    monthly += [("b", "2021-04-01", 5), ("a", "2021-04-01", 5), ("b", "2021-05-01", 1)]
    runs = charts.chart_runs(spark.createDataFrame(monthly, "item_id string, month string, n long").selectExpr("item_id", "date(month) month", "n"), 1)
    day = dt.date.fromisoformat
    assert sorted(map(tuple, runs.collect())) == [
        ("a", day("2020-11-01"), day("2021-03-01")),
        ("a", day("2021-05-01"), day("2021-05-01")),
        ("b", day("2021-04-01"), day("2021-04-01")),
    ]

"""Visits and signup errors on a stream equal the SQL over all events at once, with late rows and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfspark.sources.tables import read_table
from shelfspark.streaming import activity
from tests.oracle import assert_same, duck


@pytest.fixture()
def arrivals(spark, small_dir, odd_dir, tmp_out):
    """Lands the events of the dirty tables in five files, each event up to 20 hours late; called with the files to land."""
    late = F.pmod(F.xxhash64("event_id", "ts"), F.lit(20 * 3600))
    events = read_table(spark, odd_dir, "events").withColumn("at", F.unix_timestamp(F.col("ts").cast("timestamp")) + late)
    first, last = events.agg(F.min("at"), F.max("at")).first()
    part = F.coalesce(F.floor((F.col("at") - first) * 5 / (last - first + 1)), F.lit(0))

    def land(parts):
        for number in parts:
            events.where(part == number).drop("at").coalesce(1).write.mode("append").parquet(os.path.join(tmp_out, "landing"))
        return os.path.join(tmp_out, "landing")

    return land


@pytest.mark.parametrize(
    "stream, result, sql",
    [
        (activity.user_visits_stream, activity.user_visits, activity.USER_VISITS_SQL),
        (activity.signup_errors_stream, activity.signup_errors, activity.SIGNUP_ERRORS_SQL),
    ],
    ids=["visits", "signups"],
)
def test_stream_equals_sql_over_all_events(spark, odd_dir, tmp_out, arrivals, stream, result, sql):
    out, progress = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "progress")
    stream(spark, arrivals([0, 1, 2]), out, progress)
    given_out = spark.read.parquet(out).count()
    assert 0 < given_out < result(spark, out, progress).count()  # some are still open
    landing = arrivals([3, 4])
    for _ in range(2):  # the second time there is nothing new
        stream(spark, landing, out, progress)
    assert_same(result(spark, out, progress), duck(odd_dir), sql)
    # Nearly all state is freed: only the last day or so can still change.
    assert spark.read.parquet(out).count() > 0.8 * result(spark, out, progress).count()

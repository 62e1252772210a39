"""Site events in the light of each other: what led to an event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import sequence
from shelfspark.session import checkpoint


def previous_other_event(events: DataFrame, **sequence_kwargs) -> DataFrame:
    """Each event with the type and time of its user's latest earlier event of another type, null if there is none.

    ``events`` has event_id, user_id, ts and event_type. Rows without one of the last three are left out, and repeated rows
    stay. If several other types share the latest time, the first in order is taken.

    A user's events are one point for each time, with the types met there. The point before an event answers it,
    unless that has the event's type only. Then the answer is the last point before the run of such
    points. Running maxima carry it along, over as many tasks as a busy user's events need.
    """
    known = events.dropna(subset=["user_id", "ts", "event_type"]).select("event_id", "user_id", "ts", "event_type")
    met = known.select("user_id", "ts", "event_type").distinct().groupBy("user_id", "ts")
    # Two types are enough: one of them is another.
    points = met.agg(F.slice(F.array_sort(F.collect_list("event_type")), 1, 2).alias("types"))
    points = checkpoint(sequence(points, [("user_id", True), ("ts", True)], **sequence_kwargs))
    point = F.struct("user_id", "ts", "types")
    one, two = (points.select((F.col("seq") + back).alias("seq"), point.alias(name)) for back, name in ((1, "one"), (2, "two")))
    placed = points.join(one, "seq", "left").join(two, "seq", "left")
    of_user = lambda name: F.when(F.col(f"{name}.user_id") == F.col("user_id"), F.col(name))
    placed = placed.select("seq", "user_id", "ts", of_user("one").alias("one"), of_user("two").alias("two"))
    goes_on = (F.size("one.types") == 1) & (F.col("one.types") == F.col("two.types"))
    start = F.when(~F.coalesce(goes_on, F.lit(False)), F.struct("seq", F.col("two.ts").alias("ts"), F.col("two.types").alias("types")))
    runs = sequence(placed.withColumn("start", start), [("seq", True)], position_col="again", maxima=["start"], **sequence_kwargs)
    runs = checkpoint(runs.select("user_id", "ts", "one", F.col("top_start").alias("older")))

    other = lambda types: F.get(F.filter(types, lambda kind: kind != F.col("event_type")), F.lit(0))
    near, far = other(F.col("one.types")), other(F.col("older.types"))
    return known.join(runs, ["user_id", "ts"]).select(
        "event_id",
        "user_id",
        "ts",
        "event_type",
        F.coalesce(near, far).alias("prev_type"),
        F.when(near.isNotNull(), F.col("one.ts")).when(far.isNotNull(), F.col("older.ts")).alias("prev_ts"),
    )


PREVIOUS_OTHER_EVENT_SQL = """
WITH e AS (SELECT event_id, user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT a.user_id, a.ts, a.event_type, ARG_MIN(b.event_type, (-EPOCH_US(b.ts), b.event_type)) AS prev_type, MAX(b.ts) AS prev_ts
      FROM (SELECT DISTINCT user_id, ts, event_type FROM e) a JOIN e b
        ON a.user_id = b.user_id AND b.ts < a.ts AND b.event_type <> a.event_type
      GROUP BY ALL)
SELECT e.*, prev_type, prev_ts FROM e LEFT JOIN p USING (user_id, ts, event_type)
"""

"""Site events as they arrive: users' visits, and errors soon after a signup.

Both streams keep their state in Spark's checkpoint and free it by watermark. A visit is given
out once no event can extend it, a signup without errors once none can follow. What is still
open can be read from the state at any time, so the results are complete without ending
the stream. Times without a zone are taken as UTC, the recommended session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import path_exists
from shelfspark.sources.tables import EVENTS_SCHEMA

#: How much later than newer events an event may arrive.
DELAY = "1 day"
VISIT_GAP = "30 minutes"

VISITS = "user_id long, session_start timestamp, session_end timestamp, events long, errors long, purchases long"
SIGNUP_ERRORS = "signup_id long, user_id long, signup_ts timestamp, error_id long, error_ts timestamp"


def _events(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    events = (
        spark.readStream.schema(EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    return events.where("user_id is not null and ts is not null").withColumn("ts", F.col("ts").cast("timestamp"))


def _run(rows: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    query = rows.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint_dir).start(output_dir, "parquet", "append")
    query.awaitTermination()


def _state(spark: SparkSession, checkpoint_dir: str, **options) -> DataFrame | None:
    """What the stream still holds as ``value``; None before its first batch."""
    if not path_exists(spark, f"{checkpoint_dir}/state"):
        return None
    return spark.read.format("statestore").options(**options).load(checkpoint_dir).select("value")


def _without_zone(rows: DataFrame) -> DataFrame:
    return rows.select([F.col(f.name).cast("timestamp_ntz").alias(f.name) if f.dataType.typeName() == "timestamp" else f.name for f in rows.schema])


def user_visits_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Group the events of every file now in ``landing_dir`` into visits, and stop. Call again when files have arrived.

    A visit goes on as long as each event comes at most ``VISIT_GAP`` after the one before.
    """
    events = _events(spark, landing_dir, files_per_batch).withWatermark("ts", DELAY)
    visits = events.groupBy("user_id", F.session_window("ts", VISIT_GAP).alias("visit")).agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    closed = visits.select("user_id", F.col("visit.start").alias("session_start"), "session_end", "events", "errors", "purchases")
    _run(closed, output_dir, checkpoint_dir)


def user_visits(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """user_id, session_start, session_end, events, errors and purchases of every visit so far, open ones included."""
    visits, state = spark.read.schema(VISITS).parquet(output_dir), _state(spark, checkpoint_dir)
    if state is not None:
        # Kept by place: grouping key, window, then the aggregates in their order.
        kept = "struct<user_id:long, visit:struct<start:timestamp, end:timestamp>, last:timestamp, events:long, errors:long, purchases:long>"
        open_visits = state.select(F.col("value").cast(kept).alias("v"))
        visits = visits.union(open_visits.select("v.user_id", "v.visit.start", "v.last", "v.events", "v.errors", "v.purchases"))
    return _without_zone(visits)


def signup_errors_stream(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Match signups with their user's errors within the next hour, over every file now in ``landing_dir``, and stop."""
    of_type = lambda kind: _events(spark, landing_dir, files_per_batch).where(F.col("event_type") == kind)
    signups = of_type("signup").select(F.col("event_id").alias("signup_id"), "user_id", F.col("ts").alias("signup_ts"))
    errors = of_type("error").select(F.col("event_id").alias("error_id"), F.col("user_id").alias("error_user"), F.col("ts").alias("error_ts"))
    soon = F.expr("user_id = error_user and error_ts > signup_ts and error_ts <= signup_ts + interval 1 hour")
    matched = signups.withWatermark("signup_ts", DELAY).join(errors.withWatermark("error_ts", DELAY), soon, "left")
    _run(matched.drop("error_user"), output_dir, checkpoint_dir)


def signup_errors(spark: SparkSession, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """signup_id, user_id, signup_ts, error_id and error_ts of every match so far; null errors for signups without one."""
    matches, state = spark.read.schema(SIGNUP_ERRORS).parquet(output_dir), _state(spark, checkpoint_dir, joinSide="left")
    if state is not None:
        # Whether a signup has a match depends on its user and time only, so repeated rows are alike.
        waiting = state.select("value.*").join(matches.select("user_id", "signup_ts"), ["user_id", "signup_ts"], "left_anti")
        matches = matches.unionByName(waiting, allowMissingColumns=True)
    return _without_zone(matches)


USER_VISITS_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, COALESCE(ts - LAG(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTES, TRUE) AS starts FROM e),
v AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS events,
       COUNT(*) FILTER (event_type = 'error') AS errors, COUNT(*) FILTER (event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""

SIGNUP_ERRORS_SQL = """
SELECT s.event_id AS signup_id, s.user_id, s.ts AS signup_ts, e.event_id AS error_id, e.ts AS error_ts
FROM events s LEFT JOIN events e
  ON e.event_type = 'error' AND e.user_id = s.user_id AND e.ts > s.ts AND e.ts <= s.ts + INTERVAL 1 HOUR
WHERE s.event_type = 'signup' AND s.user_id IS NOT NULL AND s.ts IS NOT NULL
"""

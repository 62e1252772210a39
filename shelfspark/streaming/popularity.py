"""Per-book monthly read counts kept up to date as ratings arrive.

Each micro-batch (one arrival file) is filtered against the watermark in
force when it starts -- the greatest ``rated_at`` of all earlier batches
minus the allowed delay -- and its kept rows are pre-aggregated to
``(item_id, month)`` partials. Partials and a one-row progress record
(largest timestamp, rows dropped as late) are written keyed by batch id;
together with the query checkpoint they are the operator's state, and
a restart recomputes an unfinished batch identically. The result is the
sum of the partials: one row per (book, calendar month in UTC).

The watermark is applied to raw rows exactly (a row is late when its
timestamp is strictly before the watermark); a calendar month is not a
fixed-length window, which is why this is done in ``foreachBatch`` rather
than with a windowed streaming aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import path_exists
from shelfspark.sources.ratings import is_valid_rating, normalize_ratings
from shelfspark.sources.tables import RATINGS_SCHEMA

DELAY = dt.timedelta(days=30)
_MICROS_PER_DAY = 86_400_000_000
_PROGRESS_SCHEMA = "max_ts_micros bigint, dropped_late bigint, rows bigint"


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def book_popularity_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    delay: dt.timedelta = DELAY,
    files_per_batch: int = 1,
) -> None:
    """Process every arrival file now in ``landing_dir`` and stop."""
    delay_micros = int(delay.total_seconds() * 1_000_000)
    progress_dir = f"{output_dir}/progress"
    # Greatest rated_at (micros) of the batches handled so far. The durable
    # progress rows are read only for the first batch of a run, so a restart
    # (or a replayed batch) starts from what earlier batches committed.
    seen: dict[str, int | None] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = normalize_ratings(batch.where(is_valid_rating() & F.col("rated_at").isNotNull())).persist()
        try:
            if "max_ts" not in seen:
                seen["max_ts"] = None
                if path_exists(spark, progress_dir):
                    earlier = spark.read.parquet(progress_dir).where(F.col("batch_id") < batch_id)
                    seen["max_ts"] = earlier.agg(F.max("max_ts_micros")).first()[0]
            watermark = seen["max_ts"] - delay_micros if seen["max_ts"] is not None else None
            micros = F.unix_micros(F.col("ts"))
            late = micros < F.lit(watermark) if watermark is not None else F.lit(False)
            kept = valid.where(~late)
            partial = kept.groupBy("item_id", utc_month(F.col("ts")).alias("month")).agg(
                F.count(F.lit(1)).cast("bigint").alias("reads"), F.sum("rating").cast("bigint").alias("rating_sum")
            )
            partial.write.mode("overwrite").parquet(f"{output_dir}/partials/batch_id={batch_id}")
            progress = valid.agg(
                F.max(micros).alias("max_ts_micros"),
                F.count_if(late).cast("bigint").alias("dropped_late"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
            ).first()
            spark.createDataFrame([tuple(progress)], _PROGRESS_SCHEMA).write.mode("overwrite").parquet(
                f"{progress_dir}/batch_id={batch_id}"
            )
            top = progress["max_ts_micros"]
            if top is not None:
                seen["max_ts"] = top if seen["max_ts"] is None else max(seen["max_ts"], top)
        finally:
            valid.unpersist()

    stream = (
        spark.readStream.schema(RATINGS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def book_popularity(spark: SparkSession, output_dir: str) -> DataFrame:
    """item_id, month, reads and mean_rating from the partials written so far."""
    partials = spark.read.parquet(f"{output_dir}/partials")
    totals = partials.groupBy("item_id", "month").agg(
        F.sum("reads").cast("bigint").alias("reads"), F.sum("rating_sum").alias("_sum")
    )
    return totals.select("item_id", "month", "reads", (F.col("_sum") / F.col("reads")).alias("mean_rating"))


def late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows dropped as late, per micro-batch."""
    return spark.read.parquet(f"{output_dir}/progress").select("batch_id", "rows", "dropped_late")

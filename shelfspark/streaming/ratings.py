"""Streaming ingest of the ratings log, and the latest-rating table.

Arrival files land in a folder; a Structured Streaming query reads them one
file per micro-batch (``maxFilesPerTrigger=1``) and hands each batch to
``foreachBatch``. Every write is keyed by the batch id and replaces that
batch's partition, and the query's checkpoint records which batches
committed, so a restart replays at most the unfinished batch and overwrites
its partial output: no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.ratings import ingest_ratings, rating_outcome
from shelfspark.sources.tables import RATINGS_SCHEMA


def _write_batch_part(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def ingest_ratings_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> None:
    """Process every arrival file now in ``landing_dir`` and stop.

    Writes ``clean/``, ``quarantine/`` and ``counts/`` below ``output_dir``,
    each partitioned by batch id. Call again when new files arrive; already
    processed files are skipped by the checkpoint.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = ingest_ratings(batch)
        _write_batch_part(result.clean, f"{output_dir}/clean", batch_id)
        _write_batch_part(result.quarantine, f"{output_dir}/quarantine", batch_id)
        outcome = rating_outcome()
        counts = batch.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(outcome == "valid").alias("kept"),
            F.count_if(outcome == "rating_out_of_range").alias("quarantined"),
            F.count_if(outcome.isin("null_user", "null_book", "null_rating")).alias("dropped"),
        )
        _write_batch_part(counts, f"{output_dir}/counts", batch_id)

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


def ingested_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The clean append-only table written by ``ingest_ratings_stream``."""
    return spark.read.parquet(f"{output_dir}/clean").drop("batch_id")


def ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows, kept, quarantined and dropped per micro-batch."""
    return spark.read.parquet(f"{output_dir}/counts")


# -- latest rating per (reader, book) -------------------------------------

_OLDEST = -(2**63)


def _latest_key() -> F.Column:
    """Order of 'latest': rated_at (missing is oldest), then file_no, then rating."""
    ts_key = F.coalesce(F.unix_micros(F.col("ts")), F.lit(_OLDEST))
    return F.struct(ts_key.alias("k_ts"), F.col("file_no").alias("k_file"), F.col("rating").alias("k_rating"), "ts")


def file_partials(valid: DataFrame) -> DataFrame:
    """Per (file_no, user_id, item_id): the file's latest row and its row count."""
    return valid.groupBy("file_no", "user_id", "item_id").agg(
        F.max(_latest_key()).alias("latest"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def merge_rating_files(spark: SparkSession, valid: DataFrame, table_dir: str) -> list[int]:
    """Merge every not-yet-merged arrival file of ``valid`` into the latest-rating table at ``table_dir``."""
    return merge_new_files(spark, valid, table_dir, file_partials)


def merge_new_files(spark: SparkSession, valid: DataFrame, table_dir: str, summarise: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Add what ``summarise`` makes of every not-yet-merged arrival file of ``valid`` to the table at ``table_dir``.

    The table is log-structured: ``files/file_no=F`` holds file F's
    summary (written with overwrite, so re-merging F changes nothing) and
    ``merged/`` records the merged file numbers for restarts. A stop
    between the two writes only causes F to be merged again identically.
    Returns the newly merged file numbers.
    """
    merged_path = f"{table_dir}/merged"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(merged_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pending = valid.select("file_no").distinct()
    if fs.exists(path):
        pending = pending.join(spark.read.parquet(merged_path), "file_no", "left_anti")
    # File numbers are one per arrival file: a short list.
    new_files = sorted(r["file_no"] for r in pending.collect())
    if not new_files:
        return []
    rows = valid.where(F.col("file_no").isin(new_files))
    (
        summarise(rows)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_no")
        .parquet(f"{table_dir}/files")
    )
    record = spark.createDataFrame([(f,) for f in new_files], "file_no int").withColumn(
        "merged_at", F.current_timestamp()
    )
    record.write.mode("append").parquet(merged_path)
    return new_files


def latest_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current table: one row per (user_id, item_id) with its latest rating and all rows counted."""
    parts = spark.read.parquet(f"{table_dir}/files")
    merged = parts.groupBy("user_id", "item_id").agg(
        F.max("latest").alias("latest"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )
    return merged.select(
        "user_id", "item_id", F.col("latest.k_rating").alias("rating"), F.col("latest.ts").alias("ts"), "n_rows"
    )

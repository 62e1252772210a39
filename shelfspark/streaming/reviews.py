"""Streaming parse of review lines into review records, and their genres by a saved model.

Review lines arrive as files of (line_no, split, line). Each micro-batch is
parsed with the same Arrow-batched parser as the batch job; records and the
per-batch counts of skipped lines are written keyed by batch id, so a
restart overwrites an unfinished batch instead of duplicating it. Genres go
straight to Spark's file sink, whose log of written batches does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.classify import CategoryModel
from shelfspark.sources.reviews import parse_lines, review_records
from shelfspark.sources.tables import REVIEW_LINES_SCHEMA


def ingest_reviews_stream(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Parse every review-line file now in ``landing_dir`` and stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            review_records(parsed).write.mode("overwrite").parquet(f"{output_dir}/records/batch_id={batch_id}")
            counts = parsed.agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(~F.col("is_record")).alias("malformed"),
                F.count_if(F.col("is_record") & ~F.col("text_is_string")).alias("no_text"),
            )
            counts.write.mode("overwrite").parquet(f"{output_dir}/counts/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    stream = (
        spark.readStream.schema(REVIEW_LINES_SCHEMA)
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


def ingested_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/records").drop("batch_id")


def review_ingest_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/counts")


def classify_reviews_stream(
    spark: SparkSession, landing_dir: str, model: CategoryModel, output_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Give each test review in the files now in ``landing_dir`` its genre code, and stop.

    Call again when files have arrived: ``checkpoint_dir`` knows which lines are done. ``model`` is only applied.
    """
    lines = (
        spark.readStream.schema(REVIEW_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    scored = model.predict(review_records(parse_lines(lines.where("split = 'test'"))))
    codes = scored.select("line_no", "user_id", "review_id", F.col("genre_id").cast("int").alias("genre_id"))
    query = codes.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint_dir).start(output_dir, "parquet", "append")
    query.awaitTermination()


def classified_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """(line_no, user_id, review_id, genre_id) of every review classified so far."""
    return spark.read.schema("line_no long, user_id string, review_id string, genre_id int").parquet(output_dir)

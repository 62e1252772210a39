"""Ingest and validation of the raw ratings log.

A ratings-log row is *valid* when reader, book and rating are present and the
rating lies in 0..5 (0 means shelved without a rating). Invalid rows are never
silently mixed into training: rows missing a key are dropped and counted, rows
with an impossible rating go to a quarantine table with a reason.

Ids are kept exactly as stored -- case and trailing blanks are significant.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_table

log = logging.getLogger(__name__)

# Validation outcomes, in the order a row with several faults is classified.
OUTCOMES = ("null_user", "null_book", "null_rating", "rating_out_of_range")
MIN_RATING = 0
MAX_RATING = 5


def rating_outcome(
    user: str = "userID", book: str = "bookID", rating: str = "rating"
) -> Column:
    """'valid' or the first fault of a raw ratings row."""
    return (
        F.when(F.col(user).isNull(), F.lit("null_user"))
        .when(F.col(book).isNull(), F.lit("null_book"))
        .when(F.col(rating).isNull(), F.lit("null_rating"))
        .when(
            ~F.col(rating).between(MIN_RATING, MAX_RATING),
            F.lit("rating_out_of_range"),
        )
        .otherwise(F.lit("valid"))
    )


def is_valid_rating(
    user: str = "userID", book: str = "bookID", rating: str = "rating"
) -> Column:
    return (
        F.col(user).isNotNull()
        & F.col(book).isNotNull()
        & F.col(rating).isNotNull()
        & F.col(rating).between(MIN_RATING, MAX_RATING)
    )


def normalize_ratings(raw: DataFrame) -> DataFrame:
    """Rename raw columns to the internal names user_id, item_id, rating, ts, file_no."""
    return raw.select(
        F.col("userID").alias("user_id"),
        F.col("bookID").alias("item_id"),
        F.col("rating"),
        F.col("rated_at").alias("ts"),
        F.col("file_no"),
    )


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Training rows: valid raw rows under internal names, repeats kept.

    The filter sits directly above the Parquet scan, so the null checks and
    the range check are pushed into the reader.
    """
    return normalize_ratings(raw.where(is_valid_rating()))


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_ratings")


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of ``data_dir`` with columns user_id, item_id, rating, ts, file_no."""
    return valid_ratings(read_raw_ratings(spark, data_dir))


@dataclass
class IngestResult:
    """Outcome of ingesting a ratings log.

    ``clean`` holds valid rows, ``quarantine`` the rows whose rating is out
    of range (with ``reason``); rows with a missing key appear in neither.
    """

    raw: DataFrame
    clean: DataFrame
    quarantine: DataFrame

    def counts(self) -> dict[str, int]:
        """Rows kept, quarantined and dropped, from one aggregate pass."""
        outcome = rating_outcome()
        row = self.raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(outcome == "valid").alias("kept"),
            F.count_if(outcome == "rating_out_of_range").alias("quarantined"),
        ).first()
        rows, kept, quarantined = int(row["rows"]), int(row["kept"]), int(row["quarantined"])
        return {
            "rows": rows,
            "kept": kept,
            "quarantined": quarantined,
            "dropped": rows - kept - quarantined,
        }


def ingest_ratings(raw: DataFrame) -> IngestResult:
    """Validate a raw ratings log into clean rows and a quarantine table."""
    clean = valid_ratings(raw)
    out_of_range = (
        F.col("userID").isNotNull()
        & F.col("bookID").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.col("rating").between(MIN_RATING, MAX_RATING)
    )
    quarantine = normalize_ratings(raw.where(out_of_range)).withColumn(
        "reason", F.lit("rating_out_of_range")
    )
    return IngestResult(raw=raw, clean=clean, quarantine=quarantine)


def ingest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings of a data folder. The quarantine is written to a table, and the counts are logged."""
    result = ingest_ratings(read_raw_ratings(spark, data_dir))
    quarantine = scratch_path(spark, "quarantined-ratings")
    result.quarantine.write.parquet(quarantine)
    log.info("ratings ingested: %s; quarantine in %s", result.counts(), quarantine)
    return result.clean


def rating_validation_report(raw: DataFrame) -> DataFrame:
    """Rows and exact repeats per validation outcome.

    ``exact_repeats`` = rows of the outcome minus its distinct rows. The
    distinct count is an aggregate over all five columns after a partial
    (map-side) dedup, so a hot key never lands whole in one task.
    """
    labelled = raw.withColumn("outcome", rating_outcome())
    per_row = labelled.groupBy("outcome", *raw.columns).agg(F.count(F.lit(1)).alias("c"))
    return per_row.groupBy("outcome").agg(
        F.sum("c").cast("bigint").alias("rows"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )


def rating_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_validation_report(read_raw_ratings(spark, data_dir))


RATING_VALIDATION_REPORT_SQL = """
WITH labelled AS (
  SELECT *,
    CASE WHEN userID IS NULL THEN 'null_user'
         WHEN bookID IS NULL THEN 'null_book'
         WHEN rating IS NULL THEN 'null_rating'
         WHEN rating < 0 OR rating > 5 THEN 'rating_out_of_range'
         ELSE 'valid' END AS outcome
  FROM book_ratings)
SELECT outcome, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM labelled l2
                                              WHERE l2.outcome = l.outcome)) AS BIGINT)
         AS exact_repeats
FROM labelled l
GROUP BY outcome
"""

INGEST_RATINGS_SQL = """
SELECT userID AS user_id, bookID AS item_id, rating, rated_at AS ts, file_no
FROM book_ratings
WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating IS NOT NULL
  AND rating BETWEEN 0 AND 5
"""

"""Statistics and data-quality reports over a data folder.

Each function reads the raw tables of ``data_dir``, keeps the valid
training ratings and returns one report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import charts, ranking, sketches, stats
from shelfspark.session import checkpoint
from shelfspark.sources.pairs import read_item_pairs
from shelfspark.sources.ratings import read_raw_ratings, training_ratings
from shelfspark.streaming.popularity import utc_month


def global_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.global_stats(training_ratings(spark, data_dir))


def user_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.user_stats(training_ratings(spark, data_dir))


def item_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_stats(training_ratings(spark, data_dir))


def rating_biases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_biases(training_ratings(spark, data_dir))


def item_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.item_popularity(training_ratings(spark, data_dir))


def rank_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_items(training_ratings(spark, data_dir))


def popular_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.popular_items(training_ratings(spark, data_dir))


def chart_run_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.chart_run_ratings(training_ratings(spark, data_dir))


def popularity_coverage_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.coverage_curve(training_ratings(spark, data_dir))


def cold_start_counts(pairs: DataFrame, users: DataFrame, items: DataFrame, file: str) -> DataFrame:
    """pairs, unknown_user, unknown_item, both_unknown for one pairs table; ``users`` and ``items`` hold the known ids."""
    flagged = pairs.join(users.withColumn("_ku", F.lit(True)), "user_id", "left").join(items.withColumn("_ki", F.lit(True)), "item_id", "left")
    unknown_user = F.col("_ku").isNull()
    unknown_item = F.col("_ki").isNull()
    return flagged.agg(
        F.lit(file).alias("file"),
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_if(unknown_user).cast("bigint").alias("unknown_user"),
        F.count_if(unknown_item).cast("bigint").alias("unknown_item"),
        F.count_if(unknown_user & unknown_item).cast("bigint").alias("both_unknown"),
    )


def cold_start_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_ratings(spark, data_dir)
    # Stored once for both files, and so that the join can split a best-seller's pairs.
    known = [checkpoint(train.select(key).distinct()) for key in ("user_id", "item_id")]
    read = cold_start_counts(read_item_pairs(spark, data_dir, "pairs_read"), *known, "read")
    rating = cold_start_counts(read_item_pairs(spark, data_dir, "pairs_rating"), *known, "rating")
    return read.unionByName(rating)


COLD_START_REPORT_SQL = """
WITH t AS (SELECT userID AS user_id, bookID AS item_id FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5),
u AS (SELECT DISTINCT user_id FROM t), i AS (SELECT DISTINCT item_id FROM t),
p AS (SELECT 'read' AS file, userID, bookID FROM pairs_read
      UNION ALL SELECT 'rating' AS file, userID, bookID FROM pairs_rating),
f AS (SELECT p.file, u.user_id IS NULL AS uu, i.item_id IS NULL AS ui
      FROM p LEFT JOIN u ON p.userID = u.user_id LEFT JOIN i ON p.bookID = i.item_id)
SELECT file, CAST(COUNT(*) AS BIGINT) AS pairs,
       CAST(SUM(CASE WHEN uu THEN 1 ELSE 0 END) AS BIGINT) AS unknown_user,
       CAST(SUM(CASE WHEN ui THEN 1 ELSE 0 END) AS BIGINT) AS unknown_item,
       CAST(SUM(CASE WHEN uu AND ui THEN 1 ELSE 0 END) AS BIGINT) AS both_unknown
FROM f GROUP BY file
"""


def approx_heavy_books_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books holding at least 0.1% of valid rows, with their counts."""
    train = training_ratings(spark, data_dir).select("item_id")
    return sketches.heavy_hitters(train, "item_id").select("item_id", "n_est")


def approx_book_readers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers per book: sketch estimate, exact for small books."""
    train = training_ratings(spark, data_dir).select("item_id", "user_id")
    return sketches.distinct_per_key(train, "item_id", "user_id").withColumnRenamed("estimate", "readers_est")


# Arrival files are numbered one per calendar month, file 0 being January 2010.
FIRST_FILE_MONTH = "2010-01-01"
_MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(raw: DataFrame, first_month: str = FIRST_FILE_MONTH) -> DataFrame:
    """Per arrival file: rows, rows with a time, rows dated before the file's month, and how late.

    A row is late when its UTC date lies before the first day of its file's
    month; days late = that first day minus the row's date. The report sizes
    the delay a stream watermark must allow. One pre-aggregated row per file,
    so the cost is one pass over the log and a shuffle of a row per file and task.
    """
    day = F.floor(F.unix_micros(F.col("rated_at")) / F.lit(_MICROS_PER_DAY)).cast("int")
    month_start = F.unix_date(F.add_months(F.lit(first_month).cast("date"), F.col("file_no")))
    late_by = F.when(day < month_start, month_start - day)
    return raw.groupBy("file_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("rated_at").cast("bigint").alias("with_time"),
        F.count(late_by).cast("bigint").alias("late_rows"),
        F.max(late_by).cast("int").alias("max_days_late"),
        F.avg(late_by).cast("double").alias("mean_days_late"),
    )


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(read_raw_ratings(spark, data_dir).select("file_no", "rated_at"))


LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
  SELECT file_no,
         rated_at,
         epoch_us(rated_at) // 86400000000 AS day,
         datediff('day', DATE '1970-01-01', CAST(DATE '2010-01-01' + to_months(file_no) AS DATE)) AS month_start
  FROM book_ratings),
l AS (SELECT *, CASE WHEN day < month_start THEN month_start - day END AS late_by FROM t)
SELECT file_no,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(rated_at) AS BIGINT) AS with_time,
       CAST(COUNT(late_by) AS BIGINT) AS late_rows,
       CAST(MAX(late_by) AS INTEGER) AS max_days_late,
       CAST(AVG(late_by) AS DOUBLE) AS mean_days_late
FROM l GROUP BY file_no
"""


def rating_drift_by_month(train: DataFrame) -> DataFrame:
    """Per UTC calendar month of valid timed ratings: rows, shelved rows (0) and mean stars of the rest.

    Shows whether the ratings after a time cut-off are distributed like
    those before it. One partial row per month and task is shuffled.
    """
    timed = train.where(F.col("ts").isNotNull())
    return timed.groupBy(utc_month(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("rating") == 0).cast("bigint").alias("shelved"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).cast("double").alias("mean_stars"),
    )


def rating_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_drift_by_month(training_ratings(spark, data_dir).select("rating", "ts"))


RATING_DRIFT_BY_MONTH_SQL = """
WITH t AS (SELECT rating, epoch_us(rated_at) // 86400000000 AS day FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5 AND rated_at IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', CAST(DATE '1970-01-01' + to_days(CAST(day AS INTEGER)) AS DATE)) AS DATE) AS month,
             rating FROM t)
SELECT month,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE rating = 0) AS BIGINT) AS shelved,
       CAST(AVG(rating) FILTER (WHERE rating > 0) AS DOUBLE) AS mean_stars
FROM m GROUP BY month
"""


def reader_activity_report(train: DataFrame) -> DataFrame:
    """Per reader and UTC year of valid timed ratings: rows, shelved rows (0) and distinct books.

    Sizes reader skew and cold start over time. The distinct count runs as
    an aggregate on (reader, year, book) before the per-reader count, so the
    heaviest reader's rows are never gathered in one task.
    """
    timed = train.where(F.col("ts").isNotNull())
    return timed.groupBy("user_id", F.year(utc_month(F.col("ts"))).alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("rating") == 0).cast("bigint").alias("shelved"),
        F.countDistinct("item_id").cast("bigint").alias("books"),
    )


def reader_activity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reader_activity_report(training_ratings(spark, data_dir).select("user_id", "item_id", "rating", "ts"))


READER_ACTIVITY_REPORT_SQL = """
WITH t AS (SELECT userID AS user_id, bookID AS item_id, rating, epoch_us(rated_at) // 86400000000 AS day
           FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5 AND rated_at IS NOT NULL)
SELECT user_id,
       CAST(year(CAST(DATE '1970-01-01' + to_days(CAST(day AS INTEGER)) AS DATE)) AS INTEGER) AS year,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE rating = 0) AS BIGINT) AS shelved,
       CAST(COUNT(DISTINCT item_id) AS BIGINT) AS books
FROM t GROUP BY ALL
"""

"""Monthly charts of the most-read books, and what a run in them does to a book's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint
from shelfspark.streaming.popularity import utc_month


def chart_runs(monthly: DataFrame, size: int) -> DataFrame:
    """(item_id, first_month, last_month) for each run of consecutive months among the ``size`` books with the most rows.

    ``monthly`` has item_id, month and n. Of equals the book with the larger id is in.
    """
    best = Window.partitionBy("month").orderBy(F.desc("n"), F.desc("item_id"))
    chart = monthly.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)
    # Months of one run are as far from a fixed month as their places are from each other.
    since = F.year("month") * 12 + F.month("month") - F.row_number().over(Window.partitionBy("item_id").orderBy("month"))
    return chart.select("item_id", "month", since.alias("run")).groupBy("item_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    ).drop("run")


def chart_run_ratings(ratings: DataFrame, size: int = 10) -> DataFrame:
    """Number and mean of a book's ratings before, during and after each of its runs in the chart; months are in UTC.

    Rows without a time are left out, repeated rows count, and a mean of no ratings is null. Ratings are summed per book and
    month first, so a best-seller has no more rows than any other book read each month.
    """
    timed = ratings.where(F.col("ts").isNotNull()).select("item_id", utc_month(F.col("ts")).alias("month"), "rating")
    monthly = checkpoint(timed.groupBy("item_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    spans = {"before": F.col("month") < F.col("first_month"), "after": F.col("month") > F.col("last_month")}
    spans = {"before": spans["before"], "during": ~spans["before"] & ~spans["after"], "after": spans["after"]}
    total = lambda column, span: F.coalesce(F.sum(F.when(spans[span], F.col(column))), F.lit(0))
    return monthly.join(chart_runs(monthly, size), "item_id").groupBy("item_id", "first_month", "last_month").agg(
        *[total("n", span).alias(f"n_{span}") for span in spans],
        *[(total("s", span) / F.nullif(total("n", span), F.lit(0))).alias(f"mean_{span}") for span in spans],
    )


CHART_RUN_RATINGS_SQL = """
WITH t AS (SELECT bookID AS item_id, CAST(DATE_TRUNC('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, rating FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0 AND 5),
c AS (SELECT item_id, month FROM t GROUP BY item_id, month
      QUALIFY ROW_NUMBER() OVER (PARTITION BY month ORDER BY COUNT(*) DESC, item_id DESC) <= 10),
s AS (SELECT *, LAG(month) OVER (PARTITION BY item_id ORDER BY month) IS DISTINCT FROM CAST(month - INTERVAL 1 MONTH AS DATE) AS starts FROM c),
g AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY item_id ORDER BY month) AS run FROM s),
r AS (SELECT item_id, MIN(month) AS first_month, MAX(month) AS last_month FROM g GROUP BY item_id, run)
SELECT item_id, first_month, last_month,
       COUNT(*) FILTER (month < first_month) AS n_before,
       COUNT(*) FILTER (month BETWEEN first_month AND last_month) AS n_during,
       COUNT(*) FILTER (month > last_month) AS n_after,
       AVG(rating) FILTER (month < first_month) AS mean_before,
       AVG(rating) FILTER (month BETWEEN first_month AND last_month) AS mean_during,
       AVG(rating) FILTER (month > last_month) AS mean_after
FROM r JOIN t USING (item_id) GROUP BY ALL
"""

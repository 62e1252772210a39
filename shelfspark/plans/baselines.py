"""Simple baselines for the three tasks.

* read:     1 when the book is in the popular set (most-read books holding
            just over half of all reads), whatever the reader.
* rating:   the reader's mean rating, or the global mean for a new reader.
* category: keyword rules over the review text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.keywords import keyword_genre
from shelfspark.operators.ranking import popular_items
from shelfspark.operators.stats import user_mean_baseline
from shelfspark.operators.text import attach_review_text
from shelfspark.plans.common import publish
from shelfspark.session import checkpoint
from shelfspark.sources.pairs import read_item_pairs, read_review_pairs
from shelfspark.sources.ratings import training_ratings
from shelfspark.sources.reviews import parsed_reviews


def popularity_predictions(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """prediction = 1 when the pair's book is in the popular set, else 0."""
    # Stored for the join, so that adaptive execution can split a best-seller's pairs.
    popular = checkpoint(popular_items(train).select("item_id", F.lit(1).alias("_hit")))
    return pairs.join(popular, "item_id", "left").select(
        *pairs.columns, F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("prediction")
    )


def baseline_read(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    pairs = read_item_pairs(spark, data_dir, "pairs_read")
    preds = popularity_predictions(pairs, training_ratings(spark, data_dir))
    out = preds.select(
        "pair_no", F.col("user_id").alias("userID"), F.col("item_id").alias("bookID"), "prediction"
    )
    return publish(out, "read", output_dir)


def baseline_rating(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    pairs = read_item_pairs(spark, data_dir, "pairs_rating")
    preds = user_mean_baseline(pairs, training_ratings(spark, data_dir))
    out = preds.select(
        "pair_no", F.col("user_id").alias("userID"), F.col("item_id").alias("bookID"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return publish(out, "rating", output_dir)


def baseline_category(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keyword rules over the text of each category pair's test review(s)."""
    reviews = parsed_reviews(spark, data_dir, "test")
    pairs = read_review_pairs(spark, data_dir)
    with_text = attach_review_text(pairs, reviews)
    out = with_text.select(
        "pair_no",
        F.col("user_id").alias("userID"),
        F.col("review_id").alias("reviewID"),
        keyword_genre(F.col("review_text")).alias("prediction"),
    )
    return publish(out, "category", output_dir)


BASELINE_READ_SQL = """
WITH t AS (SELECT bookID AS item_id FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5),
c AS (SELECT item_id, COUNT(*) AS n FROM t GROUP BY item_id),
r AS (SELECT item_id,
             SUM(n) OVER (ORDER BY n DESC, item_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS before
      FROM c),
pop AS (SELECT item_id FROM r WHERE 2 * before <= (SELECT SUM(n) FROM c))
SELECT p.pair_no, p.userID, p.bookID,
       CAST(CASE WHEN pop.item_id IS NULL THEN 0 ELSE 1 END AS INTEGER) AS prediction
FROM pairs_read p LEFT JOIN pop ON p.bookID = pop.item_id
"""

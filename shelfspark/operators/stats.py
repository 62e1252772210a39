"""Reader, book and global rating statistics, biases and pair features.

All statistics are computed from *training rows* (valid ratings, repeats
counted) with ``groupBy`` aggregations, which Spark combines map-side, so a
book holding a tenth of all rows costs no more than any other. Statistics stay
keyed DataFrames that are joined to the pairs; global values (mean, largest
count) enter as scalar subqueries, computed once and shipped as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint


def global_stats(train: DataFrame) -> DataFrame:
    """One row: ``n`` training rows and their ``mean_rating`` (0 counts)."""
    return train.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("rating").cast("double").alias("mean_rating"),
    )


def key_stats(train: DataFrame, key: str) -> DataFrame:
    """Rows and mean rating per ``key`` (``user_id`` or ``item_id``)."""
    return train.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("rating").cast("double").alias("mean_rating"),
    )


def user_stats(train: DataFrame) -> DataFrame:
    return key_stats(train, "user_id")


def item_stats(train: DataFrame) -> DataFrame:
    return key_stats(train, "item_id")


def global_mean(train: DataFrame):
    """The global mean rating as a scalar subquery (computed once per query)."""
    return train.agg(F.avg("rating").cast("double")).scalar()


def rating_biases(train: DataFrame) -> DataFrame:
    """Group mean minus global mean per reader (kind 'user') and book (kind 'item')."""
    users = user_stats(train).select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "mean_rating")
    items = item_stats(train).select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), "mean_rating")
    both = users.unionByName(items)
    return both.select("kind", "id", (F.col("mean_rating") - global_mean(train)).alias("bias"))


def item_popularity(train: DataFrame) -> DataFrame:
    """Per book: rows ``n``, ``share`` of all rows, ``relative`` to the most-read book."""
    stats = item_stats(train)
    return stats.select(
        "item_id",
        "n",
        (F.col("n") / stats.agg(F.sum("n")).scalar()).alias("share"),
        (F.col("n") / stats.agg(F.max("n")).scalar()).alias("relative"),
    )


def pair_features(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Attach eight statistics to each (user_id, item_id) pair, with cold-start defaults.

    Unknown readers or books get the global mean as mean, and 0 as count,
    bias and popularity. Extra columns of ``pairs`` are kept.
    """
    users = user_stats(train).select(
        "user_id", F.col("n").alias("_un"), F.col("mean_rating").alias("_um")
    )
    items = item_stats(train)
    items = items.select(
        "item_id",
        F.col("n").alias("_in"),
        F.col("mean_rating").alias("_im"),
        (F.col("n") / items.agg(F.max("n")).scalar()).alias("_ipop"),
    )
    # Stored, both tables meet the pairs straight from a shuffle, so adaptive execution can split a best-seller's pairs.
    users, items = checkpoint(users), checkpoint(items)
    joined = (
        pairs.join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .withColumn("global_mean", global_mean(train))
    )
    user_mean = F.coalesce(F.col("_um"), F.col("global_mean"))
    item_mean = F.coalesce(F.col("_im"), F.col("global_mean"))
    return joined.select(
        *pairs.columns,
        user_mean.alias("user_mean"),
        F.coalesce(F.col("_un"), F.lit(0)).cast("bigint").alias("user_count"),
        F.coalesce(F.col("_um") - F.col("global_mean"), F.lit(0.0)).alias("user_bias"),
        item_mean.alias("item_mean"),
        F.coalesce(F.col("_in"), F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce(F.col("_im") - F.col("global_mean"), F.lit(0.0)).alias("item_bias"),
        F.coalesce(F.col("_ipop"), F.lit(0.0)).alias("item_popularity"),
        F.col("global_mean"),
    )


FEATURE_COLUMNS = [
    "user_mean",
    "user_count",
    "user_bias",
    "item_mean",
    "item_count",
    "item_bias",
    "item_popularity",
    "global_mean",
]


def bias_baseline(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Global mean + reader bias + book bias per pair; unknown keys add 0; unclipped."""
    feats = pair_features(pairs, train)
    return feats.select(
        *pairs.columns,
        (F.col("global_mean") + F.col("user_bias") + F.col("item_bias")).alias("baseline"),
    )


def user_mean_baseline(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """The reader's mean rating, or the global mean for an unknown reader; unclipped."""
    users = user_stats(train).select("user_id", F.col("mean_rating").alias("_um"))
    return pairs.join(users, "user_id", "left").select(
        *pairs.columns, F.coalesce(F.col("_um"), global_mean(train)).alias("prediction")
    )


VALID_TRAIN_SQL = """
SELECT userID AS user_id, bookID AS item_id, rating, rated_at AS ts, file_no
FROM book_ratings
WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5
"""

GLOBAL_STATS_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(rating) AS mean_rating FROM t
"""

USER_STATS_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL})
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS n, AVG(rating) AS mean_rating
FROM t GROUP BY user_id
"""

ITEM_STATS_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL})
SELECT item_id, CAST(COUNT(*) AS BIGINT) AS n, AVG(rating) AS mean_rating
FROM t GROUP BY item_id
"""

RATING_BIASES_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL}), g AS (SELECT AVG(rating) AS mu FROM t)
SELECT 'user' AS kind, user_id AS id, AVG(rating) - (SELECT mu FROM g) AS bias FROM t GROUP BY user_id
UNION ALL
SELECT 'item' AS kind, item_id AS id, AVG(rating) - (SELECT mu FROM g) AS bias FROM t GROUP BY item_id
"""

ITEM_POPULARITY_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL}),
c AS (SELECT item_id, CAST(COUNT(*) AS BIGINT) AS n FROM t GROUP BY item_id)
SELECT item_id, n, n / (SELECT SUM(n) FROM c) AS share, n / (SELECT MAX(n) FROM c) AS relative
FROM c
"""

PAIR_FEATURES_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL}),
g AS (SELECT AVG(rating) AS mu FROM t),
u AS (SELECT user_id, COUNT(*) AS n, AVG(rating) AS m FROM t GROUP BY user_id),
i AS (SELECT item_id, COUNT(*) AS n, AVG(rating) AS m FROM t GROUP BY item_id),
mx AS (SELECT MAX(n) AS mx FROM i)
SELECT p.pair_no, p.userID AS user_id, p.bookID AS item_id,
       COALESCE(u.m, g.mu) AS user_mean,
       CAST(COALESCE(u.n, 0) AS BIGINT) AS user_count,
       COALESCE(u.m - g.mu, 0.0) AS user_bias,
       COALESCE(i.m, g.mu) AS item_mean,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS item_count,
       COALESCE(i.m - g.mu, 0.0) AS item_bias,
       COALESCE(i.n / mx.mx, 0.0) AS item_popularity,
       g.mu AS global_mean
FROM pairs_rating p
CROSS JOIN g CROSS JOIN mx
LEFT JOIN u ON p.userID = u.user_id
LEFT JOIN i ON p.bookID = i.item_id
"""

BIAS_BASELINE_SQL = f"""
WITH f AS ({PAIR_FEATURES_SQL})
SELECT pair_no, user_id, item_id, global_mean + user_bias + item_bias AS baseline FROM f
"""

BASELINE_RATING_SQL = f"""
WITH t AS ({VALID_TRAIN_SQL}),
u AS (SELECT user_id, AVG(rating) AS m FROM t GROUP BY user_id)
SELECT p.pair_no, p.userID, p.bookID, COALESCE(u.m, (SELECT AVG(rating) FROM t)) AS prediction
FROM pairs_rating p LEFT JOIN u ON p.userID = u.user_id
"""

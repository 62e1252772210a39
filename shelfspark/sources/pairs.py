"""Readers for the files of pairs to score.

Pair files name a reader and a book (read and rating tasks) or a reader and a
review (category task). Column names are normalised to ``user_id`` with
``item_id`` or ``review_id``; ``pair_no`` carries the file order, so outputs
can be written back in the order of the input file. Repeated pairs are kept:
each input row gets exactly one prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import read_table

# Raw column names accepted for each normalised name.
ALIASES = {
    "user_id": ("userID", "user_id"),
    "item_id": ("bookID", "itemID", "item_id", "book_id"),
    "review_id": ("reviewID", "review_id"),
}


def normalize_pair_columns(df: DataFrame) -> DataFrame:
    renames = {}
    for target, names in ALIASES.items():
        for name in names:
            if name in df.columns and name != target:
                renames[name] = target
                break
    return df.withColumnsRenamed(renames)


def scan_item_pairs(pairs: DataFrame) -> DataFrame:
    """pair_no, user_id, item_id of pairs whose reader and book are present."""
    df = normalize_pair_columns(pairs)
    return df.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select(
        "pair_no", "user_id", "item_id"
    )


def scan_review_pairs(pairs: DataFrame) -> DataFrame:
    """pair_no, user_id, review_id of pairs whose reader and review are present."""
    df = normalize_pair_columns(pairs)
    return df.where(F.col("user_id").isNotNull() & F.col("review_id").isNotNull()).select(
        "pair_no", "user_id", "review_id"
    )


def read_item_pairs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Normalised pairs of ``pairs_read`` or ``pairs_rating``."""
    if name not in ("pairs_read", "pairs_rating"):
        raise ValueError(f"not a reader-book pairs table: {name}")
    return scan_item_pairs(read_table(spark, data_dir, name))


def read_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_review_pairs(read_table(spark, data_dir, "pairs_category"))


def scan_item_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reader-book pairs files, normalised (each file keeps its own pair_no)."""
    return read_item_pairs(spark, data_dir, "pairs_read")


def scan_review_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_review_pairs(spark, data_dir)


SCAN_ITEM_PAIRS_SQL = """
SELECT pair_no, userID AS user_id, bookID AS item_id FROM pairs_read
WHERE userID IS NOT NULL AND bookID IS NOT NULL
"""

SCAN_REVIEW_PAIRS_SQL = """
SELECT pair_no, userID AS user_id, reviewID AS review_id FROM pairs_category
WHERE userID IS NOT NULL AND reviewID IS NOT NULL
"""

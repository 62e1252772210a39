"""Declared schemas of the raw inputs and a reader for a data folder.

A data folder holds one Parquet table per input: ``book_ratings``,
``review_lines``, ``pairs_read``, ``pairs_rating``, ``pairs_category``,
``genre_codes``, ``review_books`` (which book a review is about), ``embeddings``
of review texts and the site's ``events``. Every table is read with a declared schema (ids are always
strings), so a drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("userID", T.StringType()),
        T.StructField("bookID", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("file_no", T.IntegerType()),
    ]
)

REVIEW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

ITEM_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_no", T.LongType()),
        T.StructField("userID", T.StringType()),
        T.StructField("bookID", T.StringType()),
    ]
)

REVIEW_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_no", T.LongType()),
        T.StructField("userID", T.StringType()),
        T.StructField("reviewID", T.StringType()),
    ]
)

GENRE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("genre_id", T.IntegerType()),
        T.StructField("genre", T.StringType()),
    ]
)

REVIEW_BOOKS_SCHEMA = T.StructType(
    [
        T.StructField("link_no", T.LongType()),
        T.StructField("reviewID", T.StringType()),
        T.StructField("bookID", T.StringType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]
)

SCHEMAS = {
    "book_ratings": RATINGS_SCHEMA,
    "review_lines": REVIEW_LINES_SCHEMA,
    "pairs_read": ITEM_PAIRS_SCHEMA,
    "pairs_rating": ITEM_PAIRS_SCHEMA,
    "pairs_category": REVIEW_PAIRS_SCHEMA,
    "genre_codes": GENRE_CODES_SCHEMA,
    "review_books": REVIEW_BOOKS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

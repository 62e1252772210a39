"""Reading the site's original files: gzip CSV ratings, gzip review text and CSV pairs.

Values are kept exactly: blanks, case and quotes included. An empty field counts as
missing. A missing file is an error. CSV fields may hold line breaks and gzip can't be
split, so one task reads a file; a large input is best shipped as a folder of files under
the same name, which Spark reads in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.ordering import sequence
from shelfspark.session import spread
from shelfspark.sources.pairs import normalize_pair_columns
from shelfspark.sources.ratings import MAX_RATING, MIN_RATING
from shelfspark.sources.reviews import parse_lines, review_records

RATINGS_FILE = "train_Interactions.csv.gz"
REVIEW_FILES = {"train": "train_Category.json.gz", "test": "test_Category.json.gz"}
PAIR_FILES = {"read": "pairs_Read.csv", "rating": "pairs_Rating.csv", "category": "pairs_Category.csv"}

RECORD_SCHEMA = (
    "file string, row_no bigint, user_id string, item_id string, review_id string, rating int, review_text string, category string"
)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The file's fields as text under its own header; rows with fewer fields end in nulls."""
    raw = spark.read.csv(path, header=True, multiLine=True, lineSep="\n", escape='"', maxCharsPerColumn=-1)
    return raw.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns] + ["_metadata.file_path"])


def read_ratings_file(spark: SparkSession, path: str) -> DataFrame:
    """user_id, item_id and rating of the rows that have both ids and a rating in 0..5."""
    rows = normalize_pair_columns(_read_csv(spark, path)).withColumn("rating", F.col("rating").try_cast("int"))
    complete = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return rows.where(complete & F.col("rating").between(MIN_RATING, MAX_RATING)).select("user_id", "item_id", "rating")


def read_reviews_file(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Review records of a text file with one Python dict literal per line."""
    lines = spread(spark.read.text(path, lineSep="\n"))
    return review_records(parse_lines(lines.select(F.lit(None).cast("long").alias("line_no"), F.lit(split).alias("split"), F.col("value").alias("line"))))


def read_pairs_file(spark: SparkSession, path: str) -> DataFrame:
    """row_no (place among the data rows, from 1), user_id and item_id or review_id of the rows that have both."""
    rows = normalize_pair_columns(_read_csv(spark, path)).withColumn("_place", F.monotonically_increasing_id())
    other = "item_id" if "item_id" in rows.columns else "review_id"
    numbered = sequence(rows.select("user_id", other, "file_path", "_place"), [("file_path", True), ("_place", True)], position_col="row_no")
    return numbered.where(F.col("user_id").isNotNull() & F.col(other).isNotNull()).select("row_no", "user_id", other)


def load_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the six files of ``folder`` with the columns of ``RECORD_SCHEMA``; what a source lacks is null."""
    folder = folder.rstrip("/")
    parts = {RATINGS_FILE: read_ratings_file(spark, f"{folder}/{RATINGS_FILE}")}
    for split, name in REVIEW_FILES.items():
        parts[name] = read_reviews_file(spark, f"{folder}/{name}", split).drop("line_no", "split")
    for name in PAIR_FILES.values():
        parts[name] = read_pairs_file(spark, f"{folder}/{name}")
    records = spark.createDataFrame([], RECORD_SCHEMA)
    for name, rows in parts.items():
        records = records.unionByName(rows.withColumn("file", F.lit(name)), allowMissingColumns=True)
    return records

"""How many different readers a genre has, by month of arrival and by how much they read.

Distinct readers can't be added up, but sketches of them can be merged. Each arrival file is
summed up once, into a sketch per genre and activity. All subtotals, over files too, come from
the stored sketches, so old ratings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfspark.session import checkpoint
from shelfspark.streaming.ratings import merge_new_files

#: Sketches of 2**14 slots are off by under 1% as a rule, and count small sets exactly.
SKETCH_SIZE = 14
UNKNOWN_GENRE = "unknown"


def book_genres(records: DataFrame, links: DataFrame, genre_codes: DataFrame) -> DataFrame:
    """(item_id, genre): the most frequent genre among a book's labelled reviews, of equals the one with the smaller code.

    ``records`` has review_id and category, ``links`` reviewID and bookID; repeats of either count once.
    """
    labelled = records.join(F.broadcast(genre_codes.select(F.col("genre").alias("category"), "genre_id")), "category")
    reviews = labelled.select("review_id", "category", "genre_id").distinct()
    about = links.select(F.col("reviewID").alias("review_id"), F.col("bookID").alias("item_id")).distinct()
    counts = about.join(reviews, "review_id").groupBy("item_id", "category", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("less"), "genre_id", "category"))
    return counts.groupBy("item_id").agg(first.alias("best")).select("item_id", F.col("best.category").alias("genre"))


def summarise_audience(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """file_no, genre, activity, ratings and a ``readers`` sketch. ``genres`` (item_id, genre) must be stored.

    A reader's activity goes by their ratings in the file: light up to 2, regular up to 9, heavy from 10 on.
    """
    known = ratings.join(genres, "item_id", "left").withColumn("genre", F.coalesce("genre", F.lit(UNKNOWN_GENRE)))
    per_reader = known.groupBy("file_no", "user_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("file_no", "user_id"))  # one row for each genre
    activity = F.when(total <= 2, "light").when(total <= 9, "regular").otherwise("heavy")
    return per_reader.withColumn("activity", activity).groupBy("file_no", "genre", "activity").agg(
        F.sum("n").alias("ratings"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("readers")
    )


def add_to_audience(spark: SparkSession, ratings: DataFrame, genres: DataFrame, table_dir: str) -> list[int]:
    """Sum up the arrival files of ``ratings`` that the table in ``table_dir`` lacks, and return their numbers."""
    stored = checkpoint(genres)
    return merge_new_files(spark, ratings, table_dir, lambda rows: summarise_audience(rows, stored))


def audience_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    """genre, file_no, activity, ratings and readers_est for every combination and subtotal; 'all' and -1 stand for any."""
    cube = spark.read.parquet(f"{table_dir}/files").cube("genre", "file_no", "activity").agg(
        F.sum("ratings").alias("ratings"), F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("readers_est")
    )
    return cube.select(
        F.coalesce("genre", F.lit("all")).alias("genre"),
        F.coalesce("file_no", F.lit(-1)).alias("file_no"),
        F.coalesce("activity", F.lit("all")).alias("activity"),
        "ratings",
        "readers_est",
    )

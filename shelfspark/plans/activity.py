"""What readers do on the site, and who reads what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.audience import add_to_audience, audience_cube, book_genres
from shelfspark.operators.events import previous_other_event
from shelfspark.session import scratch_path
from shelfspark.sources.ratings import training_ratings
from shelfspark.sources.reviews import parsed_reviews
from shelfspark.sources.tables import read_table


def previous_other_event_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site event with the user's latest earlier event of another type."""
    return previous_other_event(read_table(spark, data_dir, "events"))


def audience_cube_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ratings and distinct readers by genre, arrival file and activity, with all subtotals.

    With a ``table_dir`` that earlier runs have used, only files that it lacks are read.
    """
    table = table_dir or scratch_path(spark, "audience")
    genres = book_genres(parsed_reviews(spark, data_dir, "train"), read_table(spark, data_dir, "review_books"), read_table(spark, data_dir, "genre_codes"))
    add_to_audience(spark, training_ratings(spark, data_dir), genres, table)
    return audience_cube(spark, table)

"""The audience cube against exact counts, when files come at once or one by one."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from shelfspark.operators import audience
from shelfspark.plans.activity import audience_cube_job
from shelfspark.sources.ratings import training_ratings


def counted_exactly(rows, genre_of):
    """Ratings and readers of every combination and subtotal, from (user, book, file) rows."""
    per_file = Counter((user, file) for user, _, file in rows)
    ratings, readers = Counter(), defaultdict(set)
    for user, book, file in rows:
        n = per_file[user, file]
        keys = (genre_of.get(book, "unknown"), "all"), (file, -1), ("light" if n < 3 else "regular" if n < 10 else "heavy", "all")
        for key in product(*keys):
            ratings[key] += 1
            readers[key].add(user)
    return ratings, {key: len(users) for key, users in readers.items()}


def test_cube_equals_exact_counts_however_files_arrive(spark, medium_dir, tmp_out):
    train = training_ratings(spark, medium_dir)
    genres = train.select("item_id").distinct().where(F.xxhash64("item_id") % 4 != 0).withColumn(
        "genre", F.when(F.xxhash64("item_id") % 4 > 0, "children").otherwise("young_adult")
    )
    rows = [tuple(row) for row in train.select("user_id", "item_id", "file_no").collect()]
    ratings, readers = counted_exactly(rows, dict(map(tuple, genres.collect())))
    one, many = os.path.join(tmp_out, "one"), os.path.join(tmp_out, "many")
    files = audience.add_to_audience(spark, train, genres, one)
    assert audience.add_to_audience(spark, train.where("file_no < 40"), genres, many) == [file for file in files if file < 40]
    assert audience.add_to_audience(spark, train, genres, many) == [file for file in files if file >= 40]
    assert audience.add_to_audience(spark, train, genres, many) == []
    for table in (one, many):
        got = {(r.genre, r.file_no, r.activity): (r.ratings, r.readers_est) for r in audience.audience_cube(spark, table).collect()}
        assert {key: n for key, (n, _) in got.items()} == ratings
        assert all(n == readers[key] if readers[key] < 100 else abs(n - readers[key]) <= 0.05 * readers[key] for key, (_, n) in got.items())


def test_genre_of_a_book(spark):
    records = [("r1", "b"), ("r1", "b"), ("r2", "a"), ("r3", "a"), ("r3", "b"), ("r4", "other"), ("r5", None)]
    links = [(1, "r1", "x"), (2, "r1", "x"), (3, "r2", "x"), (4, "r4", "y"), (5, "r3", "z"), (6, "r5", "z"), (7, "r9", "q")]
    codes = spark.createDataFrame([(1, "a"), (0, "b")], "genre_id int, genre string")
    found = audience.book_genres(
        spark.createDataFrame(records, "review_id string, category string"), spark.createDataFrame(links, "link_no long, reviewID string, bookID string"), codes
    )
    assert sorted(map(tuple, found.collect())) == [("x", "b"), ("z", "b")]


def test_cube_of_the_dirty_tables(spark, odd_dir):
    cube = audience_cube_job(spark, odd_dir).cache()
    total = cube.where("genre = 'all' and file_no = -1 and activity = 'all'").first()
    assert total.ratings == training_ratings(spark, odd_dir).count()
    assert cube.where("file_no = -1 and activity = 'all' and genre != 'all'").agg(F.sum("ratings")).first()[0] == total.ratings

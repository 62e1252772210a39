"""The saved genre model on a stream of review lines: same genres as in one go, across a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import category
from shelfspark.sources.tables import read_table
from shelfspark.streaming import reviews


def _arrive(spark, data_dir, landing, parts):
    """Write the lines of ``parts`` of four as one file each."""
    lines = read_table(spark, data_dir, "review_lines")
    for part in parts:
        lines.where(F.col("line_no") % 4 == part).coalesce(1).write.mode("append").parquet(landing)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_gives_the_genres_of_the_batch_job_and_never_trains_again(spark, small_dir, odd_dir, tmp_out, monkeypatch, which):
    data_dir = small_dir if which == "small" else odd_dir
    landing, model_dir, out, progress = (os.path.join(tmp_out, name) for name in ("landing", "model", "genres", "progress"))
    model = category.saved_category_model(spark, data_dir, model_dir, max_iter=20)
    expected = model.predict(category.test_of(category.records_of(spark, data_dir))).select("line_no", "user_id", "review_id", "genre_id")
    fitted = category.category_model_job(spark, data_dir, max_iter=20).select("line_no", "genre_id")
    assert sorted(map(tuple, expected.select("line_no", "genre_id").collect())) == sorted(map(tuple, fitted.collect()))

    _arrive(spark, data_dir, landing, [0, 1])
    reviews.classify_reviews_stream(spark, landing, model, out, progress)
    first = reviews.classified_reviews(spark, out).count()
    monkeypatch.setattr(category, "fit_category_model", None)  # training again would fail
    _arrive(spark, data_dir, landing, [2, 3])
    for _ in range(2):  # the second time there is nothing new
        reviews.classify_reviews_stream(spark, landing, category.saved_category_model(spark, data_dir, model_dir), out, progress)
    got = reviews.classified_reviews(spark, out)
    assert 0 < first < got.count()
    key = lambda row: (row[0], str(row))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)

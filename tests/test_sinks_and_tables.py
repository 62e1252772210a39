"""Predictions files, staging, latest-rating merges and the task runner."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shelfspark.sources.ratings import ingest_ratings, read_raw_ratings, training_ratings
from shelfspark.sources.staging import stage_ratings
from shelfspark.sources.tables import table_path
from shelfspark.streaming.ratings import latest_ratings, merge_rating_files
from tests.oracle import canon


def test_ingest_counts_add_up(spark, odd_dir):
    result = ingest_ratings(read_raw_ratings(spark, odd_dir))
    counts = result.counts()
    assert counts["rows"] == counts["kept"] + counts["quarantined"] + counts["dropped"]
    assert result.clean.count() == counts["kept"]
    assert result.quarantine.where(F.col("reason") != "rating_out_of_range").count() == 0


def test_stage_reuse_and_restage(spark, small_dir, tmp_out):
    import shutil

    source = os.path.join(tmp_out, "src.parquet")
    shutil.copy(table_path(small_dir, "book_ratings"), source)
    stage_dir = os.path.join(tmp_out, "stage")
    first, how1 = stage_ratings(spark, source, stage_dir)
    second, how2 = stage_ratings(spark, source, stage_dir)
    direct, how3 = stage_ratings(spark, source, stage_dir, enabled=False)
    assert (how1, how2, how3) == ("staged", "reused", "direct")
    assert canon(first.collect()) == canon(second.collect()) == canon(direct.collect())
    os.utime(source, (1, 1))
    _, how4 = stage_ratings(spark, source, stage_dir)
    assert how4 == "staged"
    # A stage without its mark of success (a stopped run) is never reused.
    for stage in os.listdir(stage_dir):
        os.remove(os.path.join(stage_dir, stage, "_SUCCESS"))
    again, how5 = stage_ratings(spark, source, stage_dir)
    assert how5 == "staged" and again.count() == direct.count()


def test_merging_files_is_idempotent_and_order_free(spark, odd_dir, tmp_out):
    valid = training_ratings(spark, odd_dir)
    one = os.path.join(tmp_out, "one")
    merge_rating_files(spark, valid, one)
    assert merge_rating_files(spark, valid, one) == []
    split = os.path.join(tmp_out, "split")
    merge_rating_files(spark, valid.where(F.col("file_no") >= 50), split)
    merge_rating_files(spark, valid.where(F.col("file_no") >= 30), split)
    merge_rating_files(spark, valid, split)
    a = canon(latest_ratings(spark, one).collect())
    b = canon(latest_ratings(spark, split).collect())
    assert a == b
    assert len(a) == valid.select("user_id", "item_id").distinct().count()

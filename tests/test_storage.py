"""Intermediate tables and shuffles must not fill the disk on large inputs."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from shelfspark.operators import sketches
from shelfspark.session import checkpoint, work_dir


def _stored_bytes(spark) -> int:
    return sum(f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("*") if f.is_file())


def _shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return files.size()


def test_stored_rows_are_compressed(spark):
    rows = spark.range(50_000).select(F.format_string("u%010d", "id").alias("user_id"), (F.col("id") % 5).alias("rating"))
    before = _stored_bytes(spark)
    stored = checkpoint(rows)
    assert _stored_bytes(spark) - before < 10 * 50_000
    assert sorted(stored.collect()) == sorted(rows.collect())


def test_shuffle_files_go_when_their_step_ends(spark):
    before = _shuffle_files(spark)
    checkpoint(spark.range(50_000).repartition(8, "id"))
    assert _shuffle_files(spark) <= before


def test_little_read_books_get_no_sketch(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(sketches, "checkpoint", lambda df: stored.append(checkpoint(df)) or stored[-1])
    one = F.lit(-1).cast("long").alias("item_id")
    rows = spark.range(3_000).select((F.col("id") % 1_000).alias("item_id"), F.col("id").alias("user_id")).union(spark.range(900).select(one, "id"))
    found = {row.item_id: row.estimate for row in sketches.distinct_per_key(rows, "item_id", "user_id").collect()}
    assert len(found) == 1_001 and abs(found.pop(-1) - 900) < 45 and set(found.values()) == {3}
    assert [table.count() for table in stored if "_est" in table.columns] == [1]

"""Ids and texts that files must keep exactly, steps of a calibration, and sketches against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.operators import sketches
from shelfspark.sources.literal import parse_line


def test_surrogate_escapes_become_text():
    # Made-up lines: an emoji as two escapes, and half of one.
    joined, lone = (parse_line("{'review_text': 'a %s'}" % escape)[6] for escape in (r"\ud83d\ude00", r"\ud83d"))
    assert joined == "a \U0001f600" and lone == "a \ufffd"


def test_heavy_keys_and_document_frequency(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, "hot").otherwise(F.concat(F.lit("b"), F.col("id") % 30_000)).alias("item_id"))
    got = {r.item_id: r.n_est for r in sketches.heavy_hitters(rows, "item_id").collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 20_000) <= 100
    docs = spark.createDataFrame([(["a", "a", "b"],), (["a"],), ([],)], "terms array<string>")
    assert {tuple(r) for r in sketches.document_frequency(docs, "terms").collect()} == {("a", 2), ("b", 1)}

"""Original files read exactly: gzip, quotes, blanks, ragged rows and missing files."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException

from shelfspark.sources.files import load_source_files

# Made-up file contents.
REVIEWS = ["{'user_id': 'u1', 'review_id': 'r1', 'review_text': 'a\\nb', 'genre': 'comics_graphic'}", "", "{'user_id': 'u1'", "{'review_text': None}"]


def test_files_load_exactly(spark, tmp_out):
    with gzip.open(f"{tmp_out}/train_Interactions.csv.gz", "wt", newline="") as file:
        file.write('userID,bookID,rating\nu1,b1 ,5\nu1,b1 ,5\n"u,2","b""3",0\n,b1,3\nu3,b1,6\nu3,b1,\n')
    for name in ("train", "test"):
        with gzip.open(f"{tmp_out}/{name}_Category.json.gz", "wt") as file:
            file.write("\n".join(REVIEWS) + "\n")
    for name, key in (("Read", "bookID"), ("Rating", "bookID"), ("Category", "reviewID")):
        with open(f"{tmp_out}/pairs_{name}.csv", "w") as file:
            file.write(f"userID,{key},prediction\nu2,x1\n,x2\nu1, x3\n")
    rows = load_source_files(spark, tmp_out).collect()
    of = lambda name: [r for r in rows if r.file == name]
    assert sorted((r.user_id, r.item_id, r.rating) for r in of("train_Interactions.csv.gz")) == [("u,2", 'b"3', 0), ("u1", "b1 ", 5), ("u1", "b1 ", 5)]
    assert [(r.user_id, r.review_id, r.review_text, r.category) for r in of("test_Category.json.gz")] == [("u1", "r1", "a\nb", "comics_graphic")]
    assert sorted((r.row_no, r.user_id, r.item_id) for r in of("pairs_Read.csv")) == [(1, "u2", "x1"), (3, "u1", " x3")]
    assert sorted((r.row_no, r.user_id, r.review_id) for r in of("pairs_Category.csv")) == [(1, "u2", "x1"), (3, "u1", " x3")]
    assert len(rows) == 3 + 2 + 6


def test_a_missing_file_is_an_error(spark, tmp_out):
    with pytest.raises(AnalysisException):
        load_source_files(spark, tmp_out)

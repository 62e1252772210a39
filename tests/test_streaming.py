"""Streams: results equal a brute-force replay, and restarts neither lose nor repeat rows.

Arrival files are small made-up ratings written one folder per file, with
modification times in arrival order (the order a file stream consumes them).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pandas as pd

from shelfspark.streaming import popularity, ratings

UTC = dt.timezone.utc


def _ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


# Made-up arrival files: (userID, bookID, rating, rated_at).
FILES = [
    [("u1", "b1", 4, _ts(2015, 1, 3)), ("u2", "b1", 5, _ts(2015, 1, 31)), ("u3", "b2", 0, _ts(2015, 1, 15)),
     ("u3", "b2", 0, _ts(2015, 1, 15))],
    # 2015-01-10 is not late: the watermark is 2015-01-01 (Jan 31 minus 30 days).
    [("u1", "b2", 3, _ts(2015, 3, 31)), ("u4", "b1", 2, _ts(2015, 1, 10)), (None, "b1", 5, _ts(2015, 3, 2)),
     ("u5", "b3", 7, _ts(2015, 3, 3)), ("u6", "b3", 1, None)],
    # Watermark 2015-03-01: the February row is late; a row exactly at the watermark is kept.
    [("u2", "b2", 4, _ts(2015, 5, 1)), ("u7", "b1", 5, _ts(2015, 2, 20)), ("u8", "b3", 2, _ts(2015, 3, 1)),
     ("u9", "b3", -1, _ts(2015, 5, 2))],
    [("u1", "b3", 5, _ts(2015, 12, 31, 23, 59, 59)), ("u2", "b3", 3, _ts(2016, 1, 1))],
]


def _land(root: str, files: list[int]) -> None:
    for no in files:
        folder = os.path.join(root, f"arrival={no}")
        os.makedirs(folder, exist_ok=True)
        frame = pd.DataFrame(FILES[no], columns=["userID", "bookID", "rating", "rated_at"])
        frame["rating"] = frame["rating"].astype("Int32")
        frame["rated_at"] = pd.to_datetime(frame["rated_at"], utc=True).astype("datetime64[us, UTC]")
        frame["file_no"] = pd.array([no] * len(frame), dtype="Int32")
        path = os.path.join(folder, "part-0.parquet")
        frame.to_parquet(path, index=False)
        stamp = 1_500_000_000 + no
        os.utime(path, (stamp, stamp))


def _expected_popularity(files: list[int]):
    seen, counts, dropped = None, defaultdict(list), 0
    for no in files:
        valid = [r for r in FILES[no] if r[0] and r[1] and r[2] is not None and 0 <= r[2] <= 5 and r[3]]
        mark = seen - dt.timedelta(days=30) if seen is not None else None
        for user, book, stars, ts in valid:
            if mark is not None and ts < mark:
                dropped += 1
                continue
            counts[(book, dt.date(ts.year, ts.month, 1))].append(stars)
        if valid:
            top = max(r[3] for r in valid)
            seen = top if seen is None else max(seen, top)
    return {k: (len(v), sum(v) / len(v)) for k, v in counts.items()}, dropped


def _popularity_rows(spark, out):
    return {
        (r["item_id"], r["month"]): (r["reads"], r["mean_rating"])
        for r in popularity.book_popularity(spark, out).collect()
    }


def test_popularity_stream_matches_replay_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="shelfspark-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    ckpt = os.path.join(out, "_checkpoint")
    _land(landing, [0, 1])
    popularity.book_popularity_stream(spark, landing, out, ckpt)
    want, _ = _expected_popularity([0, 1])
    assert _popularity_rows(spark, out) == want
    _land(landing, [2, 3])
    popularity.book_popularity_stream(spark, landing, out, ckpt)
    popularity.book_popularity_stream(spark, landing, out, ckpt)  # nothing new: no change
    want, dropped = _expected_popularity([0, 1, 2, 3])
    got = _popularity_rows(spark, out)
    assert got.keys() == want.keys()
    for key, (reads, mean) in want.items():
        assert got[key][0] == reads and abs(got[key][1] - mean) < 1e-12
    assert popularity.late_rows(spark, out).groupBy().sum("dropped_late").first()[0] == dropped == 1


def test_ratings_ingest_restart_keeps_every_row_once(spark):
    root = tempfile.mkdtemp(prefix="shelfspark-stream-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    ckpt = os.path.join(out, "_checkpoint")
    _land(landing, [0, 1])
    ratings.ingest_ratings_stream(spark, landing, out, ckpt)
    _land(landing, [2, 3])
    ratings.ingest_ratings_stream(spark, landing, out, ckpt)
    ratings.ingest_ratings_stream(spark, landing, out, ckpt)
    got = sorted(
        (r["user_id"], r["item_id"], r["rating"]) for r in ratings.ingested_ratings(spark, out).collect()
    )
    want = sorted(
        (u, b.strip(), s) for f in FILES for u, b, s, _ in f if u and b and s is not None and 0 <= s <= 5
    )
    assert got == want
    counts = ratings.ingest_counts(spark, out).groupBy().sum("rows").first()[0]
    assert counts == sum(len(f) for f in FILES)

"""Whole jobs over a made-up site where the right answers are known."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
import tempfile

import pandas as pd
import pytest
from shelfspark.plans import baselines, category

GENRES = ["children", "comics_graphic", "fantasy_paranormal", "mystery_thriller_crime", "young_adult"]
MARKS = ["crayon", "panel", "wizard", "detective", "prom"]


def stars(reader, book):
    """What reader number ``reader`` gives book number ``book``."""
    return min(5, max(1, (reader % 5 + 1) * (book % 5 + 1) // 4))


@pytest.fixture(scope="module")
def site():
    """Readers of two groups with books of their own, of which the first are the most read, and reviews with a mark of their genre."""
    rng, start = random.Random(12), dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
    log, pairs = [], []
    for reader in range(80):
        books = sorted(range(30), key=lambda book: rng.random() * (book + 1))
        for place, book in enumerate(books[:16]):
            name = (f"u{reader}", f"b{reader % 2}_{book}")
            if place < 12:
                log.append([*name, stars(reader, book), start + dt.timedelta(days=rng.randrange(1400)), 0])
            else:
                pairs.append(name)
        pairs.append((f"u{reader}", f"b{1 - reader % 2}_{rng.randrange(30)}"))
    pairs += [("nobody", "b0_1"), ("u1", "nothing"), ("nobody", "nothing")]
    lines, reviews = [], []
    for number in range(500):
        genre = min(rng.randrange(7), 4)
        words = rng.choices(["story", "page", "plot", "liked", "character", "ending"], k=10) + [MARKS[genre]] * 3
        words += ["mystery"] * (number % 3 == 0) + ["LOVE"] * (number % 5 == 0)
        record = {"user_id": f"u{number % 80}", "review_id": f"r{number}", "review_text": " ".join(words)}
        split = "test" if number % 5 == 4 else "train"
        if split == "train":
            record["genre"] = GENRES[genre]
        else:
            reviews.append((f"r{number}", genre, record["review_text"]))
        lines.append([number, split, repr(record)])
    folder = tempfile.mkdtemp(prefix="shelfspark-site-")
    save = lambda rows, columns, name, **types: pd.DataFrame(rows, columns=columns).astype(types).to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    save(log, ["userID", "bookID", "rating", "rated_at", "file_no"], "book_ratings", rating="int32", file_no="int32", rated_at="datetime64[us, UTC]")
    for name in ("pairs_read", "pairs_rating"):
        save([(i, *pair) for i, pair in enumerate(pairs)], ["pair_no", "userID", "bookID"], name)
    asked = [(i, "u1", review) for i, (review, *_) in enumerate(reviews)] + [(900, "u1", "missing"), (901, "u2", "missing")]
    save(asked, ["pair_no", "userID", "reviewID"], "pairs_category")
    save(lines, ["line_no", "split", "line"], "review_lines")
    save(list(enumerate(GENRES)), ["genre_id", "genre"], "genre_codes", genre_id="int32")
    return folder, log, pairs, reviews


@pytest.mark.parametrize("job", [category.predict_category, category.category_svc_job, category.category_embeddings_job])
def test_genres_of_marked_reviews(spark, site, job):
    folder, _, _, reviews = site
    rows = job(spark, folder).collect()
    chosen = {row["reviewID"] if "reviewID" in row else row["review_id"]: row["prediction"] if "prediction" in row else row["genre_id"] for row in rows}
    hits = [chosen[review] == genre for review, genre, _ in reviews]
    assert sum(hits) > (0.6 if job is category.category_embeddings_job else 0.95) * len(hits)
    if job is not category.category_embeddings_job:
        assert len({row.prediction for row in rows if "missing" in tuple(row)}) == 1


def test_keyword_baseline(spark, site, tmp_out):
    folder, _, _, reviews = site
    rule = lambda body: 4 if "love" in body.lower() else 3 if "mystery" in body else 2
    expected = {review: rule(body) for review, _, body in reviews} | {"missing": 2}
    found = baselines.baseline_category(spark, folder, tmp_out).collect()
    assert len(found) == len(reviews) + 2 and all(row.prediction == expected[row.reviewID] for row in found)

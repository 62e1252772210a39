"""Quality rules and ranked search against plain recounts, on made-up texts and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfspark.llm import lexical_search, quality_rules

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recounted(text):
    """The counts of the rules, by their definitions."""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


def test_rule_counts_equal_their_definitions():
    rng = random.Random(5)
    texts = ["", " \n\t", "a", "é ü\x1c|x\x85 <b>", "\n".join(["same line", " ", "same line", "same line "])]
    for _ in range(300):
        texts.append("".join(rng.choice(["a", "b", "ö#"]) + rng.choice([" ", " ", "\n", "\r\n", "\x0b"]) for _ in range(rng.randrange(60))))
    for text in texts:
        assert quality_rules.rule_counts(text.encode()) == recounted(text)


def test_texts_unlike_trusted_ones_go(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(rng.choice(["river", "stone", "under", "walking", "light", "morning", "of", "the"]) for _ in range(40))
    shout = lambda: " ".join(rng.choice(["BUY", "NOW!!", "WIN", "$$$", "CLICK", "HERE"]) for _ in range(40))
    rows = [(i, prose() if i % 4 else shout(), i % 8 in (1, 2, 3)) for i in range(400)]
    odd = [(1000, None, None), (1001, "", True), (1002, "abc", None), (1003, "the river " * 200, None), (1004, "x" * 3_000_000, None), (5, rows[5][1], None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score boolean")
    ratios = quality_rules.fit_resemblance(docs, F.col("score"))
    got = quality_rules.apply_quality_rules(docs, ratios)
    assert got.columns == ["doc_id", *quality_rules.COUNTS, "base_failed", "score", "kept"] and got.count() == len(rows + odd)
    by_id = {r.doc_id: r for r in got.collect()}
    assert all(by_id[i].kept == bool(i % 4) and not by_id[i].base_failed for i in range(400))
    assert all(by_id[i].base_failed and not by_id[i].kept for i in range(1000, 1005)) and by_id[1000].score == by_id[1002].score == 0


def test_long_texts_are_hashed_in_portions_without_gaps(monkeypatch):
    text = bytes(random.Random(1).randrange(256) for _ in range(1000))
    whole = np.concatenate(list(quality_rules.gram_buckets(text)))
    monkeypatch.setattr(quality_rules, "PORTION", 64)
    assert len(whole) == 997 and (np.concatenate(list(quality_rules.gram_buckets(text))) == whole).all()


def test_rules_without_rows_or_trusted_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    ratios = quality_rules.fit_resemblance(empty, F.lit(True))
    assert not ratios.any() and quality_rules.apply_quality_rules(empty, ratios).count() == 0


def ranked_one_by_one(docs, items, most):
    """Every document's score for every item, by the formula."""
    terms = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")] for i, text in docs}
    terms = {i: found for i, found in terms.items() if found}
    total, length = len(terms), sum(map(len, terms.values()))
    held = Counter(t for found in terms.values() for t in set(found))
    counts = {i: Counter(found) for i, found in terms.items()}
    out = []
    for item_id, text in items:
        wanted = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        scores = []
        for i, found in terms.items():
            m = 25 + 75 * len(found) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * counts[i][t] // (1000 * counts[i][t] + 8 * m)) for t in wanted if counts[i][t])
            scores.append((-score, i))
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:most], 1)]
    return sorted(out)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", 1500)
    monkeypatch.setattr(lexical_search, "FIRST_SCORED", 4)
    rng = random.Random(7)
    words = [f"w{i}" for i in range(80)] + ["Éa", "éa", "中文", "x\x7fy", "a_b", "ſ"]
    draw = lambda most: " ".join(words[min(int(rng.paretovariate(0.7)) - 1, len(words) - 1)] for _ in range(rng.randrange(most)))
    docs = [(i, draw(60)) for i in range(600)]
    docs += [(600 + i, docs[3][1]) for i in range(30)] + [(700, None), (701, ""), (702, "-- !"), (703, "w1 " * 50_000)]
    items = [(i, draw(25)) for i in range(40)] + [(50, None), (51, "unheard"), (52, " ".join(words)), (53, docs[3][1])]
    # More columns than needed, with names that the search uses itself.
    found = lexical_search.rank_documents(
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, rank int").repartition(3),
        spark.createDataFrame(items + [items[1]], "item_id int, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked_one_by_one(docs, items, 10)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(some, items).count() == 0
    assert lexical_search.rank_documents(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0

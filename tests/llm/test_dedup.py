"""Exact, near and line deduplication against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import exact_dedup, line_dedup, simhash

SCHEMA = "doc_id long, text string, keep_id string, id string, chunk string"
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, rows):
    """Rows of (doc_id, text), with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], SCHEMA)


def odd_rows():
    rng = random.Random(5)
    words = ["Same", "same", "ÉTÉ", "été", "x", "y.", "\u00a0z", "long" * 2000]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 3)))) for i in range(120)]
    return rows + [(200 + i, "hot text") for i in range(60)] + [(300, None), (301, ""), (302, " \n"), (5, "again"), (5, "again"), (None, "HOT text")]


def test_exact_groups_equal_brute_force(spark):
    rows = odd_rows()
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(UPPER), []).append(i)
    want = []
    for i, text in rows:
        body = (text or "").translate(UPPER)
        keep = max((x for x in groups[body] if x is not None), default=None)
        want.append((i, keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.deduplicate_exact(frame(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_exact_dedup_compares_texts_not_only_digests(spark):
    docs = frame(spark, [(1, "one"), (2, "two"), (3, "two")])
    with pytest.raises(Exception, match="share the digest"):
        exact_dedup.deduplicate_exact(docs, digest=F.lit("same")).collect()


def simhash_by_hand(text, size=4):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    base = [f"w{rng.randint(0, 999)}" for _ in range(400)]
    rows = odd_rows()[:-1]
    for i in range(80):  # a chain of texts that drift apart word by word
        base = [w if rng.random() > 0.004 else f"v{i}" for w in base]
        rows.append((400 + i, " ".join(base)))
    prints = [simhash_by_hand(text) for _, text in rows]
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 4:
                parent[root(a)] = root(b)
    smallest = {}
    for (i, _), p in zip(rows, prints):
        smallest[root(p)] = min(i, smallest.get(root(p), i))
    want = sorted((i, f"{p:016x}", smallest[root(p)]) for (i, _), p in zip(rows, prints))
    assert sorted(map(tuple, simhash.group_near_duplicates(frame(spark, rows)).collect())) == want
    assert len(set(prints)) > len({w[2] for w in want}) > 20


def test_split_shards_lose_no_link(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(63)]
    for _ in range(300):
        prints.append(prints[-1] ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63))
    distinct = spark.createDataFrame([(p,) for p in set(prints)], "fp long")
    links = simhash.near_links(distinct, radius=4, shard_size=8).collect()
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        assert (a != b) and parent.keys() >= {a, b}
        parent[root(a)] = root(b)
    assert len({root(p) for p in prints}) == 1


def test_chunks_give_their_text_back(spark):
    rows = odd_rows() + [(900, "a\n\nb\n"), (901, "\n" * 5)]
    docs = frame(spark, rows).where("text is not null")
    chunks = line_dedup.cut_into_chunks(F.col("text"))
    back = docs.select("text", F.array_join(F.transform(chunks, lambda c: c.text), "\n").alias("back"))
    assert back.where("text != back").count() == 0


def test_repeated_passages_leave_all_but_the_first_document(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(f"w{rng.randint(0, 10**9)}" for _ in range(n))
    passage = "\n".join([line(60), line(55)])
    rows = [(i, f"{line(5)}\n{line(6)}\n{passage}\n{line(7)}") for i in range(40)]
    clean = [(100, line(30)), (101, "short\nlines"), (102, None), (103, ""), (104, f"{passage}\nown words\n{passage}")]
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(frame(spark, rows + clean)).collect()}
    assert len(got) == 45 and got[0].text == rows[0][1] and got[0].keep_id == "a"
    for i, text in rows[1:]:
        assert got[i].text == text.replace("\n" + passage, "")
    assert [got[i].text for i, _ in clean[:4]] == [t for _, t in clean[:4]]
    assert got[104].text == "own words"


def test_shared_runs_of_short_lines_go_whole(spark):
    rng = random.Random(11)
    line = lambda n: " ".join(f"w{rng.randint(0, 10**9)}" for _ in range(n))
    runs = [[line(rng.choice([1, 4, 12, 30])) for _ in range(size)] for size in (5, 7, 20, 60) for _ in range(10)]
    runs = [run for run in runs if sum(len(x.split()) for x in run) >= 50]
    rows, want = [], {}
    for i, run in enumerate(runs):
        for copy in range(3):
            above, below = [line(3), line(9)], [line(8), line(2)]
            rows.append((10 * i + copy, "\n".join(above + run + below)))
            want[10 * i + copy] = "\n".join(above + (run if copy == 0 else []) + below)
    rows += [(1000, "\n".join(runs[0])), (1001, "\n\n".join(runs[1]) + "\n")]  # nothing but a copy, the second with blank lines
    want |= {1000: "", 1001: ""}
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(frame(spark, rows)).collect()}
    assert len(runs) > 30 and got == want


def test_a_line_repeated_in_a_row_keeps_one_whole_passage(spark):
    got = line_dedup.deduplicate_lines(frame(spark, [(1, "\n".join(["one two three four five six"] * 30))])).first()
    assert got.text == "\n".join(["one two three four five six"] * 4)


def test_a_document_keeps_its_first_copy(spark):
    long = " ".join(f"v{i}" for i in range(80))
    got = line_dedup.deduplicate_lines(frame(spark, [(1, f"{long}\nmiddle\n{long}")])).first()
    assert got.text == f"{long}\nmiddle"


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_dedup.deduplicate_exact(empty).count() == 0
    assert simhash.group_near_duplicates(empty).count() == 0
    assert line_dedup.deduplicate_lines(empty).count() == 0

"""Spelling variants against comparing all pairs of words, on made-up words and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shelfspark.llm import spelling

SCHEMA = "text string, word string, n string"


def one_edit(a, b):
    """Whether one insertion, deletion or replacement makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def compared_one_by_one(texts):
    """The variants by their definition."""
    lower = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.append((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return sorted(out)


def made_up_words(rng):
    """Frequent words, misspelled ones of each, and anagrams."""
    words = ["".join(rng.choice("abcdeéÉ÷z") for _ in range(rng.randrange(4, 10))) for _ in range(150)]
    for word in list(words):
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abcdeÿ")
            words.append(rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]]))
        words.append("".join(rng.sample(word, len(word))))
    return words


@pytest.mark.parametrize("cell_size, leaf_size", [(16_384, 128), (20, 4)])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, cell_size, leaf_size):
    monkeypatch.setattr(spelling, "CELL_SIZE", cell_size)
    monkeypatch.setattr(spelling, "LEAF_SIZE", leaf_size)
    rng = random.Random(8)
    words = made_up_words(rng)
    texts = [rng.choice([" ", "-", "1", "ſ"]).join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(400)]
    chain = [f"xyxyx{'w' * i}" for i in range(6)]
    texts += [" ".join(word for i, word in enumerate(chain) for _ in range(3 * 2**i)), None, "", "HELLO hello Hello hellp hellp hellp", "x" * 100_000, "5 !"]
    texts += [("ab" * 3000 + " ") * 7 + ("ab" * 3000 + "b ") * 3]
    found = spelling.group_spellings(spark.createDataFrame([(text, "a", "b") for text in texts], SCHEMA).repartition(3))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got, wanted = sorted(map(tuple, found.collect())), compared_one_by_one(texts)
    assert len(got) == len(wanted) and got == wanted


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([(None, "", ""), ("abc", "", "")], SCHEMA)).count() == 0

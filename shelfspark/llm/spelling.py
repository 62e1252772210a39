"""Spelling variants: rare words led back to the frequent ones that they differ from by one edit.

A word is a point: its counts of each letter. One edit adds a letter, takes one, or does both,
so near words have points within an L1 distance of two, at equal length or one letter more or
less. The words of each length lie in a k-d tree. Its upper part is built from a bounded
sample and deals all words into cells; a word goes to its own cell and visits those that
its box, one letter up and one down, reaches. Each cell has a tree of its own, where whole
leaves are ruled out in the same way. Words whose points are close enough are then compared
letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.corpus import bounded_sample
from shelfspark.llm.worker import free_worker
from shelfspark.session import checkpoint

#: Runs of Latin letters in lower case; each is one byte in Latin-1, whose order is that of the code points.
RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Different words that a task counts before it passes them on.
COUNTED = 500_000
#: Words whose letters decide the cells, and words that a cell is to hold.
SAMPLE_SIZE = 200_000
CELL_SIZE = 16_384
LEAF_SIZE = 128
#: Letters other than a-z share the last ones of so many counts.
AXES = 32
#: Pairs of points, and letters of words, that are compared at once.
PAIRS, LETTERS = 1 << 20, 1 << 23

#: A leaf is the number of a cell or the places of its words; a branch splits at "at most so many of this letter".
Tree = tuple | object


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the Latin words of all texts with at least ``min_length`` letters and ``min_count`` occurrences."""
    texts = docs.select(F.col(text_col).cast("binary").alias("body")).where("body is not null")

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        counts: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                counts.update(RUN.findall(body.as_py().translate(LOWER).decode()))
                if len(counts) > COUNTED:
                    yield passed_on(counts)
                    counts = Counter()
        yield passed_on(counts)

    pieces = texts.mapInArrow(counted, "word string, n long").where(F.char_length("word") >= min_length)
    return pieces.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of ``AXES`` counts for each Latin-1 word; all words have the same length."""
    letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64).reshape(len(words), -1)
    axes = np.where(letters < 128, letters - 97, 26 + letters % (AXES - 26))
    flat = (axes + AXES * np.arange(len(words))[:, None]).ravel()
    return np.bincount(flat, minlength=AXES * len(words)).reshape(-1, AXES)


def grow(points: np.ndarray, rows: np.ndarray, size: float, leaf) -> Tree:
    """A tree over ``rows`` of ``points`` with up to ``size`` in a leaf, if they differ; ``leaf`` makes each leaf of its rows."""
    if len(rows) > size:
        inside = points[rows]
        middle = np.partition(inside, (len(rows) - 1) // 2, axis=0)[(len(rows) - 1) // 2]
        # The median or the value below it may cut more evenly.
        cuts = np.stack([middle - 1, middle])
        low = (inside[None] <= cuts[:, None]).sum(1)
        which, axis = np.unravel_index(np.abs(2 * low - len(rows)).argmin(), low.shape)
        if 0 < low[which, axis] < len(rows):
            at = int(cuts[which, axis])
            below = inside[:, axis] <= at
            return int(axis), at, grow(points, rows[below], size, leaf), grow(points, rows[~below], size, leaf)
    return leaf(rows)


def reached(tree: Tree, points: np.ndarray, more: bool, less: bool) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf of ``tree`` with the rows of ``points`` whose box reaches it.

    The box of a point allows one letter more, if ``more``, and one less, if ``less``. What the way to a leaf
    has used up of either is gone for the rest of it.
    """
    todo = [(tree, np.arange(len(points)), np.full(len(points), more), np.full(len(points), less))]
    while todo:
        node, rows, up, down = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        axis, at, low, high = node
        over = points[rows, axis] - at
        goes = (over <= 0) | ((over == 1) & down)
        todo.append((low, rows[goes], up[goes], (down & (over <= 0))[goes]))
        goes = (over > 0) | ((over == 0) & up)
        todo.append((high, rows[goes], (up & (over > 0))[goes], down[goes]))


def in_steps(rows: np.ndarray, step: int) -> Iterator[np.ndarray]:
    """``rows`` in parts of ``step``, or of one if that is less."""
    return (rows[at : at + max(1, step)] for at in range(0, len(rows), max(1, step)))


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For rows of letters, whether one edit makes the first word the second, which has as many letters or one more."""
    size = shorter.shape[1]
    same = shorter == longer[:, :size]
    if longer.shape[1] == size:
        return same.sum(1) == size - 1
    from_start = np.where(same.all(1), size, same.argmin(1))
    same = (shorter == longer[:, 1:])[:, ::-1]
    return from_start + np.where(same.all(1), size, same.argmin(1)) >= size


class Cell:
    """Words of one length, the most frequent first, in a k-d tree over their letter counts."""

    def __init__(self, words: list[bytes]) -> None:
        self.letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        self.points = letter_counts(words)
        self.tree = grow(self.points, np.arange(len(words)), LEAF_SIZE, lambda rows: rows)

    def near(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(rows of ``words``, rows of the cell) that are one edit apart; all ``words`` have the same length."""
        longer = self.letters.shape[1] - len(words[0])
        points = letter_counts(words)
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        # Products of floats tell squared distances, exactly up to the square of this length.
        kind = np.float32 if self.letters.shape[1] < 2048 else np.float64
        mine, theirs = points.astype(kind), self.points.astype(kind)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for leaf, all_rows in reached(self.tree, points, longer >= 0, longer <= 0):
            for rows in in_steps(all_rows, PAIRS // len(leaf)):
                ours, others = mine[rows], theirs[leaf]
                apart = (ours**2).sum(1)[:, None] + (others**2).sum(1) - 2 * ours @ others.T
                for pairs in in_steps(np.argwhere(apart <= 2), LETTERS // self.letters.shape[1]):
                    one, two = rows[pairs[:, 0]], leaf[pairs[:, 1]]
                    both = (letters[one], self.letters[two])
                    near = one_edit_apart(*(both if longer >= 0 else both[::-1]))
                    found.append((one[near], two[near]))
        return tuple(np.concatenate(side) for side in zip(*found))


def upper_trees(words: DataFrame) -> dict[int, Tree]:
    """For each length of ``words`` (word) in a bounded sample, a tree whose leaves are the numbers of cells."""
    total = words.count()
    sample = sorted(row.word.encode("latin-1") for row in bounded_sample(words.select("word"), "word", SAMPLE_SIZE).collect())
    size = CELL_SIZE * min(1.0, len(sample) / max(1, total))
    trees = {}
    for length in {len(word) for word in sample}:
        points, cells = letter_counts([word for word in sample if len(word) == length]), iter(range(len(sample)))
        trees[length] = grow(points, np.arange(len(points)), size, lambda rows, cells=cells: next(cells))
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each row of ``words`` (word, n) that has near words; form is the one of largest n."""
    trees = words.sparkSession.sparkContext.broadcast(upper_trees(words))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([word.encode("latin-1") for word in batch.column(0).to_pylist()], object)
            lengths = np.fromiter(map(len, names), np.int64, len(names))
            for length in np.unique(lengths).tolist():
                here = np.flatnonzero(lengths == length)
                points = letter_counts(list(names[here]))
                # 0 is a word's own cell; 1, 2 and 3 are visits to shorter, equally long and longer words.
                for role, more, less in ((0, False, False), (1, False, True), (2, True, True), (3, True, False)):
                    other = length + (role - 2 if role else 0)
                    for cell, rows in reached(trees.value.get(other, 0), points, more, less):
                        at = pa.array(here[rows])
                        same = [pa.array(np.full(len(rows), x, np.int32)) for x in (other, cell, role)]
                        yield pa.RecordBatch.from_arrays([*same, batch.column(0).take(at), batch.column(1).take(at)], ["length", "cell", "role", "word", "n"])

    def searched(table: pa.Table) -> pa.Table:
        names = np.array([word.encode("latin-1") for word in table["word"].to_pylist()], object)
        roles, counts = table["role"].to_numpy(), table["n"].to_numpy()
        home = np.array(sorted(np.flatnonzero(roles == 0), key=lambda i: (-counts[i], names[i])), np.int64)
        kinds = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])
        out = [kinds.empty_table()]
        cell = Cell(list(names[home])) if len(home) else None
        for role in (1, 2, 3) if cell else ():
            visitors = np.flatnonzero(roles == role)
            if len(visitors):
                mine, theirs = cell.near(list(names[visitors]))
                order = np.lexsort((theirs, mine))
                met, first, number = np.unique(mine[order], return_index=True, return_counts=True)
                best = home[theirs[order][first]]
                words_met, forms = table["word"].take(pa.array(visitors[met])), table["word"].take(pa.array(best))
                out.append(pa.table({"word": words_met, "n_near": number, "form_n": counts[best], "form": forms}))
        return pa.concat_tables(out)

    cells = words.select("word", "n").mapInArrow(dealt, "length int, cell int, role int, word string, n long")
    found = cells.groupBy("length", "cell").applyInArrow(searched, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last word that its forms lead to.

    A form is more frequent than its word, so there are no circles. Each round doubles the steps taken.
    """
    roots, moved = checkpoint(forms.select("word", F.col("form").alias("root"))), True
    while moved:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpoint(roots.join(onward, "root", "left"))
        moved = not joined.where("next is not null").isEmpty()
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
    return roots


def group_spellings(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times_as_frequent: int = 2
) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters (a-z and U+00C0 to U+00FF, A-Z lower-cased) with at least ``min_length`` letters
    and ``min_count`` occurrences ``n``. ``n_near`` counts the words that are one inserted, deleted or replaced
    letter away. ``form`` is the most frequent of them, the first in order of equals, if it is at least
    ``times_as_frequent`` times as frequent; else null, like ``form_n``, its count. ``root`` is the last of the forms that
    follow from it, or the word itself. Null and empty texts have no words, repeated rows count each time, an
    empty table gives an empty result, and other columns are not read.
    """
    words = checkpoint(count_words(docs, text_col, min_length, min_count))
    likely = F.col("form_n") >= times_as_frequent * F.col("n")
    found = checkpoint(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("form")).alias("form"), F.when(likely, F.col("form_n")).alias("form_n")
    ))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

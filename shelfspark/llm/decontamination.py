"""Finding benchmark passages in documents, exact or with a few edits.

By the q-gram lemma, a passage of m characters that a document holds with at most k
edits still shares m + 1 - q - kq of its q-grams with it, and all of them on
neighbouring diagonals (place in the document less place in the passage), because each
edit moves the diagonal by one at most. So shared q-grams are counted in overlapping
bands of diagonals, and only a band with enough of them is aligned, inside the band.
The lemma loses nothing: every passage within its edit budget is found.

The passages are the query set. They go to the tasks in blocks of bounded size, so a
long benchmark takes more passes over the documents and no more memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.worker import free_worker

#: q-grams are hashed by doubling, so q is a power of two.
Q = 8
#: Characters of a document, or of passages in a block, that are handled at once.
PORTION = 1 << 20
#: Entries of the index that are counted at once, and diagonals that are aligned at once.
ENTRIES, DIAGONALS = 1 << 21, 1 << 14
MIXER = 0x9E3779B97F4A7C15


def _folding() -> np.ndarray:
    """For each code point below 2**16 the one that stands for it: lower case, and a space for any white space."""
    lower = (chr(c).lower() for c in range(1 << 16))
    return np.array([32 if chr(c).isspace() else ord(x) if len(x) == 1 else c for c, x in enumerate(lower)], np.uint32)


FOLDING = _folding()


def fold(text: str) -> np.ndarray:
    """The code points of ``text`` in lower case with plain spaces, one for each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < len(FOLDING), FOLDING[np.minimum(points, len(FOLDING) - 1)], points)


def q_grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on."""
    grams, size = points.astype(np.uint64), 1
    while size < Q:
        grams = grams[:-size] + grams[size:] * np.uint64(pow(MIXER, size, 1 << 64)) if len(grams) > size else grams[:0]
        size *= 2
    return grams


def fewest_edits(passage: np.ndarray, region: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``region`` that is closest to ``passage``.

    Only alignments on the diagonals ``low`` to ``high`` count. Of equals the one that ends first is taken.
    """
    far = len(passage) + len(region) + 1
    steps = np.arange(high - low + 1)
    # After i characters of the passage, the column of diagonal d stands for the place i + d of the region.
    places = steps + low
    cost, start = np.where((places >= 0) & (places <= len(region)), 0, far), places
    for char in passage:
        inside = (places >= 0) & (places < len(region))
        unlike = region[np.where(inside, places, 0)] != char
        replaced = np.where(inside, cost + unlike, far)
        dropped = np.append(cost[1:], far) + 1  # the region lacks this character
        best = np.minimum(replaced, dropped)
        origin = np.where(dropped < replaced, np.append(start[1:], 0), start)
        run = np.minimum.accumulate(best - steps)  # each further character of the region costs one
        source = np.maximum.accumulate(np.where(best - steps == run, steps, 0))
        places = places + 1
        cost, start = np.where((places >= 0) & (places <= len(region)), run + steps, far), origin[source]
    at = int(cost.argmin())
    return int(cost[at]), int(start[at]), int(places[at])


def exact_place(passage: np.ndarray, region: np.ndarray) -> tuple[int, int, int] | None:
    """(0, start, end) of the first exact copy of ``passage`` in ``region``, which needs no alignment."""
    whole, part, at = region.tobytes(), passage.tobytes(), -1
    while (at := whole.find(part, at + 1)) >= 0:
        if at % region.itemsize == 0:
            start = at // region.itemsize
            return 0, start, start + len(passage)
    return None


@dataclass
class PassageIndex:
    """A block of passages with their q-grams, sorted, and where each stands.

    ``seen`` tells for the first 20 bits of a q-gram whether any begins so, which rules out most at once.
    """

    ids: list
    points: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    longest: int
    seen: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def index_passages(passages: list[tuple], edit_rate: float) -> PassageIndex:
    """Index (id, text) pairs; each may differ in ``edit_rate`` of its characters, or fewer if the lemma allows no more.

    Only q-grams that a passage has once count, so that white space and other repetition don't match everywhere.
    An edit spoils at most ``Q`` of them, and a quarter must be left to tell places apart, which bounds the edits in
    repetitive passages. A passage without any such q-gram is found by its exact text only.
    """
    points = [fold(text) for _, text in passages]
    sizes = np.array([len(p) for p in points])
    found = [np.unique(q_grams(p), return_index=True, return_counts=True) for p in points]
    grams, places = ([x[i][x[2] == 1] for x in found] for i in (0, 1))
    single = np.array([len(g) for g in grams])
    budgets = np.maximum(0, np.minimum((sizes * edit_rate).astype(int), 3 * single // (4 * Q)))
    owners = np.repeat(np.arange(len(grams)), single)
    places, flat = np.concatenate(places), np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << 20, bool)
    seen[flat >> np.uint64(44)] = True
    needed = single - budgets * Q
    return PassageIndex([i for i, _ in passages], points, budgets, needed, int(sizes.max()), seen, flat[order], owners[order], places[order])


def shared_per_band(hits: np.ndarray, first: np.ndarray, counts: np.ndarray, index: PassageIndex, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, shared q-grams) of the bands that the q-grams at the places ``hits`` fall in.

    A key is the passage's number and its band. Each q-gram has ``counts`` entries in the index from ``first`` on; they
    are counted in steps, as a common one has an entry for many passages.
    """
    keys, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum(), ENTRIES), "right")
    for a, b in zip(steps, [*steps[1:], len(hits)]):
        own = counts[a:b]
        entries = np.repeat(first[a:b] - np.cumsum(own) + own, own) + np.arange(own.sum())
        owners = index.owners[entries]
        # Bands are twice as wide as they lie apart, so all diagonals of an occurrence share one of them.
        bands = (np.repeat(hits[a:b], own) - index.places[entries] + longest) // (index.budgets[owners] + 1)
        new = owners * (1 << 32) + bands
        new, shared = np.unique(np.concatenate([new, new - 1]), return_counts=True)
        if not len(keys):
            keys, totals = new, shared
            continue
        keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        totals = np.bincount(at, np.concatenate([totals, shared]), len(keys)).astype(np.int64)
    return keys, totals


def joined_bands(keys: np.ndarray, index: PassageIndex) -> Iterator[tuple[int, int, int]]:
    """(passage number, first band, last band) of each row of neighbouring bands, up to ``DIAGONALS`` wide."""
    start = before = None
    for key in keys.tolist():
        if start is not None and (key > before + 2 or (key - start) * (int(index.budgets[start >> 32]) + 1) > DIAGONALS):
            yield start >> 32, start & (1 << 32) - 1, before & (1 << 32) - 1
            start = None
        start, before = key if start is None else start, key
    if start is not None:
        yield start >> 32, start & (1 << 32) - 1, before & (1 << 32) - 1


def keep_best(found: dict[int, tuple[int, int, int]], new: dict[int, tuple[int, int, int]]) -> None:
    """Take over the places of ``new`` with fewer edits, or as many and an earlier start."""
    for owner, place in new.items():
        found[owner] = min(found.get(owner, place), place)


def find_exactly(owners: np.ndarray, points: np.ndarray, begin: int, index: PassageIndex) -> dict[int, tuple[int, int, int]]:
    """Passage number -> (0, start, end) for those ``owners`` that ``points``, from character ``begin`` of a text on, hold unchanged."""
    places = ((owner, exact_place(index.points[owner], points)) for owner in owners.tolist())
    return {owner: (0, begin + place[1], begin + place[2]) for owner, place in places if place}


def find_passages(text: str, index: PassageIndex) -> Iterator[tuple]:
    """(passage id, start, end, edits) for each passage that ``text`` holds within its budget, at its best place."""
    points = fold(text)
    longest = 2 * index.longest + 2
    found: dict[int, tuple[int, int, int]] = {}
    for begin in range(0, max(1, len(points) - Q + 1), PORTION):
        own = points[begin : begin + PORTION + longest]
        keep_best(found, find_exactly(np.flatnonzero(index.needed < 1), own, begin, index))
        grams = q_grams(own)
        hits = np.flatnonzero(index.seen[grams >> np.uint64(44)])
        first = np.searchsorted(index.grams, grams[hits])
        same = index.grams[np.minimum(first, len(index.grams) - 1)] == grams[hits]
        hits, first = hits[same], first[same]
        if not len(hits):
            continue
        counts = np.searchsorted(index.grams, grams[hits], "right") - first
        keys, shared = shared_per_band(hits, first, counts, index, longest)
        keys = keys[shared >= index.needed[keys >> 32]]
        if not len(keys):
            continue
        keep_best(found, find_exactly(np.unique(keys >> 32), own, begin, index))  # before any alignment, which takes far longer
        for owner, band, last in joined_bands(keys, index):
            passage, budget = index.points[owner], int(index.budgets[owner])
            low, high = band * (budget + 1) - longest, (last + 2) * (budget + 1) - longest
            if high < 0 or found.get(owner, (1,))[0] == 0:
                continue  # it would begin before the text, or is found already
            at = max(0, low)
            region = own[at : high + 2 * budget + len(passage)]
            if not len(region):
                continue
            edits, start, end = fewest_edits(passage, region, max(low, -budget) - at - budget, high - at + budget)
            if edits <= budget:
                keep_best(found, {owner: (edits, begin + at + start, begin + at + end)})
    for owner, (edits, start, end) in found.items():
        yield index.ids[owner], start, end, edits


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The passages of at least ``2 * Q`` characters in blocks of about ``PORTION`` characters, one block in memory at a time."""
    block, size = [], 0
    long_enough = benchmark.where(F.char_length(text_col) >= 2 * Q).select(id_col, text_col)
    for passage, text in long_enough.toLocalIterator():
        block.append((passage, text))
        size += len(text)
        if size >= PORTION:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark passage that it holds: id, item_id, start, end and edits.

    ``start`` and ``end`` are characters of the document's text, at the best place of the passage. Case and
    kinds of white space make no difference. Null and empty texts hold nothing, passages under 16 characters
    are too short to tell and not sought, and repeated rows on either side give repeated rows. Empty
    tables give an empty result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text != ''")
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    kinds = f"{id_col} {rows.schema['doc'].dataType.simpleString()}, {item_id_col} {item_type}, start long, end long, edits int"
    session = docs.sparkSession
    parts = []
    for block in passage_blocks(benchmark, item_id_col, item_text_col):
        shared = session.sparkContext.broadcast(index_passages(block, edit_rate))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            free_worker()
            for batch in batches:
                met = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in find_passages(text.as_py(), shared.value)]
                if met:
                    at, *columns = zip(*met)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), *map(pa.array, columns[:3]), pa.array(columns[3], pa.int32())],
                        [id_col, item_id_col, "start", "end", "edits"],
                    )

        parts.append(rows.mapInArrow(search, kinds))
    return reduce(DataFrame.unionAll, parts) if parts else session.createDataFrame([], kinds)

"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits: a bit is 1 if it is set in over half of the
hashes of the document's word shingles. Two fingerprints link when at most
``radius`` bits differ, and the components of the links are the groups.

To find the links, the distinct fingerprints are dealt into shards. The 64 bits are
cut into ``radius + 2`` blocks. Differing bits lie in at most ``radius`` of them, so
two linked fingerprints agree in at least two blocks and meet in the shard of those
two. A shard is a BK-tree: each child hangs at its Hamming distance from the parent,
and a search follows only the edges within the radius of its own distance. Shards over
``SHARD_SIZE`` fingerprints are split and each pair of parts is searched, which loses no
link. The trees are built where the shuffle puts the shards, because trees over a whole
corpus have no bound that would allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.components import connected_components
from shelfspark.llm.worker import free_worker
from shelfspark.session import checkpoint

SHARD_SIZE = 2048
#: Copies of one fingerprint come back to their group over this many shuffle keys.
SALTS = 8
SHINGLES_AT_ONCE = 1 << 16
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 without words.

    A-Z count as a-z. Words are split at ASCII white space; a text with fewer words than
    a shingle has is one shingle. Repeated shingles count each time.
    """
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(1, len(words) - words_per_shingle + 1)
    ends = ends[min(words_per_shingle, len(words)) - 1 :]
    counts = np.zeros(64, np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        spans = zip(starts[at : min(at + SHINGLES_AT_ONCE, last)].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """(id, fp) for each row of ``docs``; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            found = [fingerprint(body.as_py(), words_per_shingle) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


class BKTree:
    """Fingerprints in a tree whose edges are labelled with Hamming distances."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def within(self, value: int, radius: int) -> list[int]:
        """The fingerprints of the tree that differ from ``value`` in at most ``radius`` bits."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            if children:
                todo += [child for edge, child in children.items() if -radius <= edge - distance <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            if distance not in node[1]:
                node[1][distance] = (value, {})
                return
            node = node[1][distance]


def spanning_links(parts: tuple[int, int], members: Iterable[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links that join what is linked among ``members`` (part, fingerprint): each fingerprint with its set's root.

    With two different parts, only links from one to the other are sought; those inside a part are found elsewhere.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    tree, asked = BKTree(), []
    for part, value in members:
        if part != parts[0]:
            asked.append(value)
            continue
        if parts[0] == parts[1]:
            _unite(root, parent, value, tree.within(value, radius))
        tree.add(value)
    for value in asked:
        _unite(root, parent, value, tree.within(value, radius))
    return [(x, root(x)) for x in list(parent) if root(x) != x]


def _unite(root, parent: dict[int, int], value: int, others: list[int]) -> None:
    for other in others:
        low, high = sorted((root(value), root(other)))
        if low != high:
            parent[high] = low


def shard_keys(fp: Column, radius: int) -> Column:
    """One key for each pair of the ``radius + 2`` blocks of ``fp``: the pair's number and both blocks' bits."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned(fp, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    return F.array(
        *[
            F.lit(i << (2 * width)).cast("long") + F.shiftleft(a, width) + b
            for i, (a, b) in enumerate(combinations(blocks, 2))
        ]
    )


def near_links(distinct: DataFrame, radius: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` (fp) within ``radius`` bits, directly or in steps."""
    keyed = distinct.select("fp", F.explode(shard_keys(F.col("fp"), radius)).alias("shard"))
    shared = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / shard_size).cast("int")
    dealt = keyed.join(shared, "shard").select("fp", "shard", parts.alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "fp"
    )
    cell = ["shard", "low", "high"]

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, low, high), members in groupby(rows, key=lambda row: row[:3]):
            found = spanning_links((low, high), ((part, fp & (1 << 64) - 1) for *_, part, fp in members), radius)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(side, "<u8").view("<i8")) for side in zip(*found)], ["a", "b"]
                )

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(searched, "a long, b long").distinct()


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, radius: int = 4
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id reachable over links, the row's own included. Null and
    empty texts and texts of white space have fingerprint zero and link like any other. Null ids
    are never a component's id unless it has no other. Repeated rows are copies of each other.
    An empty table gives an empty result, and other columns are not read.
    """
    rows = checkpoint(fingerprints(docs, id_col, text_col, words_per_shingle))
    distinct = checkpoint(rows.groupBy("fp").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    linked = connected_components(near_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    named = linked.join(distinct, "fp").select("fp", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    alone = distinct.where("n > 1").join(linked, "fp", "left_anti").select("fp", F.col("first_id").alias("component_id"))
    grouped = named.join(smallest, "component").select("fp", "component_id").unionByName(alone)
    salt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    salted = grouped.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).withColumn("grouped", F.lit(True))
    return rows.withColumn("salt", salt).join(salted, ["fp", "salt"], "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )

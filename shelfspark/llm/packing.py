"""Documents as token ids, packed into training sequences of one length.

Tasks tokenise documents and pack them in portions of bounded size. A document longer than
a sequence is split; nothing is cut off. The segments go longest first, each into the
sequence with the least room that still holds it. A segment tree over the possible amounts of
room finds that sequence in a few steps.

Each row of the result is one row of the id matrix, in bytes, with what attention and
position embeddings need to keep its documents apart.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.worker import keep_in_worker

#: How the byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern knows it. It fails on very long runs, which are always one piece.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class RoomTree:
    """Which amounts of room, from 0 to ``most``, some sequence has left."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.counts[at] += by
            at >>= 1

    def least_from(self, size: int) -> int | None:
        """The least room of at least ``size`` that a sequence has."""
        at = size + self.leaves
        if self.counts[at]:
            return size
        while at & 1 or not self.counts[at + 1]:  # climb until a filled right neighbour
            at >>= 1
            if at <= 1:
                return None
        at += 1
        while at < self.leaves:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        return at - self.leaves


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Which of ``sizes``, none above ``length``, share a sequence; lists of their positions."""
    tree, with_room, packs = RoomTree(length), [[] for _ in range(length + 1)], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room = tree.least_from(sizes[i])
        if room is None:
            room, pack = length, len(packs)
            packs.append([])
        else:
            pack = with_room[room].pop()
            tree.change(room, -1)
        packs[pack].append(i)
        with_room[room - sizes[i]].append(pack)
        tree.change(room - sizes[i], 1)
    return packs


def byte_tokenizer(ranks: bytes):
    """The tokenizer of a .tiktoken rank file's content."""
    from tiktoken import Encoding

    table = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def token_ids(tokenizer, text: str) -> list[int]:
    """The ids of ``text``, however long its white space is.

    Before other text, the last character of a run belongs to what follows, as in the pattern.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[at : run.start()])
        ids += tokenizer._encode_single_piece(text[run.start() : end])
        at = end
    return ids + tokenizer.encode_ordinary(text[at:])


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    end_id: int,
    length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    portion: int = 4_000_000,
) -> DataFrame:
    """One row per packed sequence of ``length`` ids.

    pack_id          number of the sequence: its task, then its place there
    ids              ``length`` ids as little-endian 16-bit numbers (32-bit if the vocabulary needs it), padded with ``end_id``
    positions        as many 32-bit numbers that begin at 0 with each segment and in the padding
    segment_ends     0 and the cumulative lengths of the segments, without the padding
    doc_ids, starts  per segment its document and where in the document's ids it begins

    Each document ends with ``end_id``, so null and empty texts are segments of one id. Repeated rows are
    packed each time. An empty table gives an empty result, and other columns are not read. ``portion``
    is about how many ids a task holds before it packs them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    width = "<u2" if end_id < 1 << 16 and ranks.count(b"\n") < 1 << 16 else "<u4"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        tokenizer = keep_in_worker(table, lambda: byte_tokenizer(table))
        segments, held, done = [], 0, 0
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(tokenizer, text.as_py()), end_id], width)
                segments += [(doc.as_py(), at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= portion:
                    yield from _rows(segments, length, end_id, first + done, batch.schema.field(0).type)
                    done, segments, held = done + len(segments), [], 0
            id_kind = batch.schema.field(0).type
        if segments:
            yield from _rows(segments, length, end_id, first + done, id_kind)

    return rows.mapInArrow(
        packed,
        f"pack_id long, ids binary, positions binary, segment_ends array<int>, doc_ids array<{id_type}>, starts array<long>",
    )


def _rows(segments: list[tuple], length: int, end_id: int, first: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    packs = best_fit_decreasing([len(ids) for _, _, ids in segments], length)
    for at in range(0, len(packs), 512):
        columns = [[] for _ in range(6)]
        for n, pack in enumerate(packs[at : at + 512]):
            own = [segments[i] for i in pack]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in own)])
            rest = np.full(length - ends[-1], end_id, own[0][2].dtype)
            spans = [*np.diff(ends), len(rest)]
            values = (
                first + at + n,
                np.concatenate([*(ids for _, _, ids in own), rest]).tobytes(),
                np.concatenate([np.arange(span, dtype="<i4") for span in spans]).tobytes(),
                ends.tolist(),
                [doc for doc, _, _ in own],
                [start for _, start, _ in own],
            )
            for column, value in zip(columns, values):
                column.append(value)
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int64()))
        names = ["pack_id", "ids", "positions", "segment_ends", "doc_ids", "starts"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

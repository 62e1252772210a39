"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text becomes characters, and an agenda holds the adjacent pairs that form a piece,
best score first. The best pair, the leftmost of equals, is merged; the pairs beside it
are looked up anew; and so on until no pair is left. Two things make this fast:

* No piece has white space inside or mixes letters with other characters, which is
  checked when a vocabulary is loaded. A text therefore falls into tokens that never
  merge with each other, and each distinct token is encoded once per worker.
* New tokens of equal length are encoded together: each round takes the best pair of
  every one of them. Long tokens have an agenda of their own.

Each Arrow batch's new tokens are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.worker import keep_in_worker

SPACE = "▁"
LETTER = r"[^\W\d_²³¹¼-¾]"
OTHER = rf"(?:(?!{LETTER})[^{SPACE}])"
TOKEN = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
LONG = 32
#: A worker forgets its tokens beyond this number, and never keeps one longer than LONG.
REMEMBERED = 300_000
NEVER = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes with one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [
            i for i in range(size)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) or self.library.is_unused(i))
        ]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        if any(char not in self.ids for char in set("".join(self.ids))) or self.library.piece_to_id("<0x00>") == self.library.unk_id():
            raise ValueError("the vocabulary needs each character of its pieces, and all bytes, as pieces of their own")
        if any(SPACE in piece.lstrip(SPACE) or ("\n" in piece and piece != "\n") for piece in self.ids):
            raise ValueError("the vocabulary has pieces that run across white space")
        self.parts = re.compile(rf"{SPACE}*(?:{LETTER}+|{OTHER}+)|{SPACE}+")
        if any(len(self.parts.findall(piece)) != 1 for piece in self.ids):
            raise ValueError("the vocabulary has pieces that mix letters with other characters")
        self.bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.newline = self.ids.get("\n", self.bytes[10])

        order = np.unique([-self.library.get_score(i) for i in self.ids.values()])
        rank = {i: int(np.searchsorted(order, -self.library.get_score(i))) for i in self.ids.values()}
        #: Characters without a piece get a number from ``size`` on and end as their bytes.
        self.size, self.base = size, size + 0x110000
        self.letters = np.arange(size, self.base, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        merges = sorted(
            (self.ids[piece[:cut]] * self.base + self.ids[piece[cut:]], rank[i], i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        )
        self.pairs, self.ranks, self.merged = (np.array(column, np.int64) for column in zip(*merges))
        self.merge_of = {pair: (order, i) for pair, order, i in merges}
        self.numerals = list(map(str, range(size)))
        self.numbers = list(range(size))  # one object for each id, whatever number of tokens has it
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {"": ()}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged id) of each pair; pairs that form no piece have the rank NEVER."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NEVER), self.merged[at]

    def merge_together(self, parts: list[str]) -> list[list[int]]:
        """The symbols of ``parts``, which all have the same length, after all merges."""
        n, width = len(parts), len(parts[0])
        symbols = self.letters[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")].reshape(n, width)
        agenda, merged = self._look_up(symbols[:, :-1], symbols[:, 1:])
        where, done = np.arange(n), [[]] * n
        while len(where):
            if width > 1:
                best = agenda.argmin(1)
                going = agenda[np.arange(len(where)), best] != NEVER
            else:
                going = np.zeros(len(where), bool)
            for i, row in zip(where[~going].tolist(), symbols[~going].tolist()):
                done[i] = row
            if not going.any():
                break
            where, symbols, agenda, merged, best = where[going], symbols[going], agenda[going], merged[going], best[going]
            rows = np.arange(len(where))
            symbols[rows, best] = merged[rows, best]
            keep = np.ones_like(symbols, bool)
            keep[rows, best + 1] = False
            symbols = symbols[keep].reshape(len(rows), width - 1)
            keep = np.ones_like(agenda, bool)
            keep[rows, best] = False
            agenda, merged = agenda[keep].reshape(len(rows), width - 2), merged[keep].reshape(len(rows), width - 2)
            width -= 1
            for at in (best - 1, best):  # the pairs that the new symbol is in
                rows = np.flatnonzero((at >= 0) & (at < width - 1))
                at = at[rows]
                agenda[rows, at], merged[rows, at] = self._look_up(symbols[rows, at], symbols[rows, at + 1])
        return done

    def merge_alone(self, part: str) -> list[int]:
        """The symbols of one part of any length after all merges, by a heap of pairs."""
        symbols = self.letters[np.frombuffer(part.encode("utf-32-le"), "<u4")].tolist()
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (found := self.merge_of.get(symbols[left] * self.base + symbols[right])):
                heapq.heappush(agenda, (found[0], left, symbols[left], symbols[right], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, a, b, merged = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue  # one of the two has been merged since
            symbols[left], symbols[right], after[left] = merged, -1, after[right]
            if after[right] >= 0:
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [x for x in symbols if x >= 0]

    def learn(self, tokens: Iterable[str]) -> None:
        """Encode tokens met for the first time, and check them against the library."""
        split = {token: self.parts.findall(token) for token in tokens}
        by_length, encoded = defaultdict(list), {}
        for part in set(chain.from_iterable(split.values())):
            by_length[len(part)].append(part)
        for length, parts in by_length.items():
            found = self.merge_together(parts) if length <= LONG else map(self.merge_alone, parts)
            for part, symbols in zip(parts, found):
                if max(symbols) >= self.size:
                    symbols = [i for x in symbols for i in ([x] if x < self.size else [self.bytes[v] for v in chr(x - self.size).encode()])]
                encoded[part] = symbols
        for token, parts in split.items():
            ids = chain.from_iterable(map(encoded.__getitem__, parts))
            self.known[token] = tuple(map(self.numbers.__getitem__, ids))
        expected = self.library.encode("\n" + "\n".join(split).replace(SPACE, " "))
        own = [self.ids[SPACE], *chain.from_iterable((self.newline, *self.known[token]) for token in split)]
        if expected != own:
            raise ValueError("an encoding differs from the sentencepiece library's")

    def encode_batch(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text, without begin or end ids; an empty text has none."""
        lines = [self._tokens(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        new = set(chain.from_iterable(lines)) - self.known.keys()
        if new:
            self.learn(new)
        for tokens in lines:
            yield list(chain.from_iterable(map(self.known.__getitem__, tokens)))
        for token in new:
            if len(token) > LONG:
                del self.known[token]

    @staticmethod
    def _tokens(text: str) -> list[str]:
        """``text``, after a space, cut before each run of spaces and around line breaks."""
        if not text:
            return []
        if "  " in text or text[0] == " " or SPACE in text or "\0" in text:
            return TOKEN.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text).replace(" ", "\0" + SPACE).replace("\n", "\0\n\0").split("\0")

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


def _in_portions(column: pa.Array, chars: int = 2_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column, null as empty, in lists of about ``chars`` characters."""
    portion, size = [], 0
    for value in column:
        portion.append(value.as_py() or "")
        size += len(portion[-1])
        if size > chars:
            yield portion
            portion, size = [], 0
    yield portion


def _per_text(docs: DataFrame, model: bytes, id_col: str, text_col: str, schema: str, describe: Callable) -> DataFrame:
    """The id of each row of ``docs`` with what ``describe(codec, ids)`` returns for its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        own = keep_in_worker(model, lambda: PieceCodec(model))
        names = [field.split()[0] for field in schema.split(", ")]
        for batch in batches:
            at = 0
            for texts in _in_portions(batch.column(1)):
                if texts:
                    found = zip(*[describe(own, ids) for ids in own.encode_batch(texts)])
                    ids = batch.column(0).slice(at, len(texts))
                    yield pa.RecordBatch.from_arrays([ids, *map(_column, found)], ["id", *names])
                    at += len(texts)

    return rows.mapInArrow(encoded, f"id {rows.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_col)


def _column(values: tuple) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32())) if isinstance(values[0], list) else pa.array(values)


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the piece ids of its whole text.

    ``model`` holds the bytes of a sentencepiece model file. Null and empty texts have no ids. Repeated
    rows are encoded alike, an empty table gives an empty result, and other columns are not read.
    """
    return _per_text(docs, model, id_col, text_col, "ids array<int>", lambda own, ids: (ids,))


def encoding_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, and SHA-256 digests of its ids, joined by commas, and of its decoded text."""

    def digests(own: PieceCodec, ids: list[int]) -> tuple:
        joined = ",".join(map(own.numerals.__getitem__, ids))
        return len(ids), sha256(joined.encode()).hexdigest(), sha256(own.decode(ids).encode()).hexdigest()

    return _per_text(docs, model, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)

"""Quality rules: plain limits first, then how much a text resembles trusted ones.

A text's n-grams of ``GRAM`` bytes are hashed into ``BUCKETS`` buckets. Two multinomials
over the buckets are compared, that of trusted texts and that of the whole corpus. A
text's score is the mean log-likelihood ratio of its n-grams, which doesn't depend on its
length. Texts that score at least ``THRESHOLD`` stay; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.worker import free_worker

GRAM = 4
BUCKETS = 1 << 16
#: Bytes of a text whose n-grams are hashed at once.
PORTION = 1 << 20
#: N-grams that each bucket is taken to have as often among trusted texts as in the corpus.
SMOOTHING = 20.0
THRESHOLD = 0.0
FEWEST_WORDS = 20
#: Highest share, in percent, of words in repeated windows.
MOST_REPEATED = 30
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
#: Bytes that continue a character in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))


def words_in_repeats(words: list[bytes], width: int = WINDOW) -> int:
    """How many of ``words`` lie in a window of ``width`` words that the text has twice or more."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    size = 1
    while size < width:  # windows are equal if their first and last parts are
        step = min(size, width - size)
        _, names = np.unique(names[:-step] * len(words) + names[step:], return_inverse=True)
        size += step
    starts = np.flatnonzero(np.bincount(names)[names] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def rule_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a UTF-8 text; words are split at ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACE + CONTINUING)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
    )


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of a text, a portion at a time; none if it is shorter than ``GRAM``."""
    for at in range(0, len(text) - GRAM + 1, PORTION):
        part = np.frombuffer(text, np.uint8, min(PORTION + GRAM - 1, len(text) - at), at).astype(np.uint32)
        grams = part[: len(part) - GRAM + 1].copy()
        for i in range(1, GRAM):
            grams = grams * np.uint32(257) + part[i : len(part) - GRAM + 1 + i]
        yield (grams * np.uint32(0x9E3779B1)) >> np.uint32(16)


def fit_resemblance(docs: DataFrame, trusted: Column, text_col: str = "text") -> np.ndarray:
    """Log ratio of each bucket's frequency among the rows where ``trusted`` is true to that among all rows.

    Every row of ``docs`` counts. Without trusted rows or texts all ratios are 0.
    """
    rows = docs.select(F.col(text_col).cast("binary"), F.coalesce(trusted, F.lit(False))).dropna()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch.column(0), batch.column(1).to_pylist()):
                for buckets in gram_buckets(text.as_py()):
                    found = np.bincount(buckets, minlength=BUCKETS)
                    seen[0] += found
                    if is_trusted:
                        seen[1] += found
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, seen[:, used])], ["bucket", "whole", "trusted"])

    sums = rows.mapInArrow(counted, "bucket long, whole long, trusted long").groupBy("bucket").agg(F.sum("whole"), F.sum("trusted"))
    whole, liked = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, m in sums.collect():
        whole[bucket], liked[bucket] = n, m
    expected = whole * (liked.sum() / max(1.0, whole.sum()))
    return np.log((liked + SMOOTHING) / (expected + SMOOTHING))


def apply_quality_rules(
    docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per row of ``docs``: id, the ``COUNTS``, base_failed, score and kept.

    ``base_failed`` texts have under 20 words, or over 30% of their words in windows of eight words that
    repeat; they never stay. A null text counts as empty, which fails for want of words and scores 0. Repeated
    rows give repeated rows, an empty table an empty result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    kinds = f"id {rows.schema[0].dataType.simpleString()}, {', '.join(f'{name} long' for name in COUNTS)}, score double"

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            texts = [body.as_py() for body in batch.column(1)]
            counts = np.array([rule_counts(text) for text in texts], np.int64).reshape(-1, len(COUNTS)).T
            sums = [sum(float(ratios[buckets].sum()) for buckets in gram_buckets(text)) for text in texts]
            scores = [total / max(1, len(text) - GRAM + 1) for total, text in zip(sums, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts), pa.array(scores, pa.float64())], ["id", *COUNTS, "score"]
            )

    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.mapInArrow(judged, kinds).select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept")
    )

"""Text quality by regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed towards a normal shape. The
labelled texts give a mean and a covariance for each class, shrunk towards its
diagonal and towards the covariance of both. The score of a text is the probability
of the good class, from the difference of the two log densities. Their Mahalanobis
distances use Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATISTICS = ("capitals", "symbols", "bars", "marks", "digits", "repeats", "variety", "word_length", "size")


def _byte_kinds() -> np.ndarray:
    """0 letter, 1 capital, 2 digit, 3 white space, 4 sentence mark, 5 bar, 6 exclamation or question mark, 7 other."""
    kinds = np.full(256, 7, np.uint8)
    for kind, chars in enumerate((bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b" \t\n\r\v\f", b".,;:'\"()-", b"|", b"!?")):
        kinds[list(chars)] = kind
    return kinds


KINDS = _byte_kinds()


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for a UTF-8 text, each as a logarithm; an empty text has them too."""
    counts = np.zeros(8)
    for at in range(0, len(text), 1 << 20):
        counts += np.bincount(KINDS[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at)], minlength=8)
    words = text.split()
    letters, solid = counts[0] + counts[1], len(text) - counts[3]
    share = lambda part, whole: float(np.log((part + 0.5) / (whole + 50)))
    return [
        share(counts[1], letters),
        share(counts[7], solid),
        share(counts[5], solid),
        share(counts[6], solid),
        share(counts[2], solid),
        share(sum(map(eq, words, words[1:])), len(words)),
        float(np.log((len(set(words)) + 1) / (len(words) + 1) ** 0.9)),
        float(np.log((solid + 5) / (len(words) + 1))),
        float(np.log(len(words) + 1)),
    ]


def describe_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, stats) for each row of ``docs``; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [text_statistics(body.as_py()) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])

    return rows.mapInArrow(described, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


@dataclass
class QualityModel:
    """Per class, bad then good: log prior less half the log determinant, mean, inverse of the Cholesky factor."""

    offsets: list[float]
    means: list[np.ndarray]
    whiteners: list[np.ndarray]

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of the good class for each row of ``stats``."""
        if not self.offsets:
            return np.full(len(stats), 0.5)
        bad, good = (
            offset - 0.5 * (((stats - mean) @ whitener.T) ** 2).sum(1)
            for offset, mean, whitener in zip(self.offsets, self.means, self.whiteners)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality_model(described: DataFrame, shrink_to_diagonal: float = 0.1, shrink_to_pooled: float = 0.1) -> QualityModel:
    """Fit on all rows of ``described`` (stats, label 0 or 1) by sums that Spark gathers per class.

    Without at least two rows of each class there is nothing to tell apart, and every score is 0.5.
    """
    k = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(k)]
    pairs = list(combinations_with_replacement(range(k), 2))
    sums = described.where("label in (0, 1)").groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("first"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second")
    )
    found = {row.label: row for row in sums.collect() if row.n > 1}
    if len(found) < 2:
        return QualityModel([], [], [])
    total = sum(row.n for row in found.values())
    means, spreads = [], []
    for label in (0, 1):
        n, mean, square = found[label].n, np.array(found[label].first) / found[label].n, np.zeros((k, k))
        for (i, j), value in zip(pairs, found[label].second):
            square[i, j] = square[j, i] = value
        means.append(mean)
        spreads.append(square / n - np.outer(mean, mean))
    pooled = sum(found[label].n * spread for label, spread in enumerate(spreads)) / total
    offsets, whiteners = [], []
    for label, spread in enumerate(spreads):
        mixed = (1 - shrink_to_pooled) * spread + shrink_to_pooled * pooled
        mixed = (1 - shrink_to_diagonal) * mixed + shrink_to_diagonal * np.diag(np.diag(mixed)) + 1e-6 * np.eye(k)
        factor = np.linalg.cholesky(mixed)
        offsets.append(float(np.log(found[label].n / total) - np.log(np.diag(factor)).sum()))
        whiteners.append(np.linalg.inv(factor))
    return QualityModel(offsets, means, whiteners)


def score_quality(described: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(id, score, predicted) for each row of ``described`` (id, stats); predicted is 1 from ``threshold`` up."""

    @F.arrow_udf("double")
    def score(stats: pa.Array) -> pa.Array:
        return pa.array(model.score(stats.flatten().to_numpy().reshape(len(stats), -1)))

    scored = described.select("id", score("stats").alias("score"))
    return scored.select("id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""The documents that match each item of a query set best, by BM25 in whole numbers.

Only terms of the items count. One pass over the corpus stores for each document how often
it has each of them. A second pass over these postings ranks, portion by portion: the
documents of a portion are grouped by the mask of an item's terms that they have, and the
masks are evaluated from the highest score that their terms allow, until none that is left
can reach the best documents found. Each portion gives its best documents for each item,
and the best of those are the result.

Items are searched in blocks of ``BLOCK_CHARS`` characters, which bounds what is sent to
the tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shelfspark.llm.worker import free_worker
from shelfspark.session import checkpoint

BLOCK_CHARS = 4_000_000
#: Documents whose scores are worked out first; each further step takes twice as many.
FIRST_SCORED = 64
#: Other ASCII characters than letters and digits part terms. Only A-Z are lower-cased.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and any characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """(id, terms with their counts) of each item, in blocks of limited length; an item has the terms of all its different texts."""
    whole = items.groupBy(F.col(id_col).alias("id")).agg(F.array_join(F.collect_set(text_col), " ").cast("binary").alias("text"))
    block, size = [], 0
    for item_id, text in whole.toLocalIterator():
        block.append((item_id, Counter(terms_of(bytes(text)))))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_postings(rows: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, counts) for each row of ``rows`` (id, body) with a term: all its terms, and those of ``vocabulary``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            sizes, found = [], []
            for body in batch.column(1):
                terms = terms_of(body.as_py())
                sizes.append(len(terms))
                found.append(Counter([vocabulary[term] for term in terms if term in vocabulary]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([list(x) for x in found], pa.list_(pa.int32())),
                    pa.array([list(x.values()) for x in found], pa.list_(pa.int64())),
                ],
                ["id", "n", "terms", "counts"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {id_type}, n long, terms array<int>, counts array<long>").where("n > 0")


class Portion:
    """The postings of some documents: for each term the places of the documents that have it, and its part of their scores."""

    def __init__(self, size: int, terms: np.ndarray, places: np.ndarray, parts: np.ndarray) -> None:
        order = np.lexsort((places, terms))
        terms, self.places, self.parts, self.size = terms[order], places[order], parts[order], size
        found, starts = np.unique(terms, return_index=True)
        self.spans = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)])))

    def best(self, item: list[tuple[int, int]], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of at least the ``most`` best documents for an ``item`` of (term, weight), ties with the last included."""
        met = [(self.places[a:b], weight * self.parts[a:b]) for term, weight in item for a, b in [self.spans.get(term, (0, 0))] if b > a]
        masks = np.zeros((self.size, len(met) // 64 + 1), np.uint64)
        for i, (places, _) in enumerate(met):
            masks[places, i // 64] |= np.uint64(1 << i % 64)
        if masks.shape[1] == 1:
            groups, group_of = np.unique(masks[:, 0], return_inverse=True)
            groups = groups[:, None]
        else:
            groups, group_of = np.unique(masks, axis=0, return_inverse=True)
        highest = np.zeros(len(groups), np.int64)
        for i, (_, scores) in enumerate(met):
            highest += (groups[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64) * scores.max()
        by_mask = np.argsort(-highest[group_of], kind="stable")
        limits = highest[group_of][by_mask]
        last, done, step = int(np.searchsorted(-limits, 0)), 0, FIRST_SCORED
        scored, threshold = np.zeros(self.size, np.int64), 1
        while done < last and limits[done] >= threshold:
            # Masks are scored whole: a step ends where the next lower limit begins.
            end = int(np.searchsorted(-limits, -limits[min(done + step, last) - 1], "right"))
            chosen = np.sort(by_mask[done:end])
            for places, scores in met:
                at = np.minimum(np.searchsorted(places, chosen), len(places) - 1)
                scored[chosen] += np.where(places[at] == chosen, scores[at], 0)
            done, step = end, 2 * step
            if done >= most:
                threshold = max(1, int(np.partition(scored, -most)[-most]))
        found = np.flatnonzero(scored >= threshold)
        return found, scored[found]


def search_block(postings: DataFrame, block: list[tuple], vocabulary: dict[bytes, int], most: int, item_type: T.DataType) -> DataFrame:
    """(item_id, id, score) of each portion's best documents for the items of ``block``."""
    docs, length = postings.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * docs + 2) / (2 * held.get(term, 0) + 1))) for term in vocabulary.values()}
    items = [(item_id, [(vocabulary[t], times * weight[vocabulary[t]]) for t, times in terms.items()]) for item_id, terms in block]
    shared = postings.sparkSession.sparkContext.broadcast([(i, [(t, w) for t, w in item if w and t in held]) for i, item in items])

    def ranked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes, terms, counts = batch.columns
            places = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            m = 25 + 75 * sizes.to_numpy() * docs // length
            times = counts.flatten().to_numpy()
            portion = Portion(len(ids), terms.flatten().to_numpy(), places, 1_000_000_000 * times // (1000 * times + 8 * m[places]))
            for item_id, item in shared.value:
                found, scores = portion.best(item, most)
                if len(found):
                    named = pa.array([item_id] * len(found), to_arrow_type(item_type))
                    yield pa.RecordBatch.from_arrays([named, ids.take(pa.array(found)), pa.array(scores)], ["item_id", "id", "score"])

    return postings.mapInArrow(ranked, f"item_id {item_type.simpleString()}, id {postings.schema['id'].dataType.simpleString()}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``most`` best documents of each item with a score above 0, the best first.

    Equal scores go by ascending document id, null ids first. Null texts and texts without terms are not
    counted or found, and items without terms or matches have no row. A repeated document is found
    once for each of its rows. Rows with one item id are one item, with the terms of its different texts.
    Empty tables give an empty result, and other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body")).where("body is not null")
    item_type = items.schema[item_id_col].dataType
    parts = []
    for block in item_blocks(items, item_id_col, item_text_col):
        vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        parts.append(search_block(checkpoint(find_postings(rows, vocabulary)), block, vocabulary, most, item_type))
    if not parts:
        kinds = f"item_id {item_type.simpleString()}, id {rows.schema['id'].dataType.simpleString()}, score long"
        parts = [rows.sparkSession.createDataFrame([], kinds)]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")

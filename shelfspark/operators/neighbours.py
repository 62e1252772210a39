"""The most similar vectors of every vector, without comparing all pairs.

Vectors are dealt into cells around centres that are fitted on a bounded sample. Each vector is
compared with those of the cells whose centres are closest to it. How many cells that
takes depends on the data, so it is measured: a sample of vectors is compared with all others,
and the cells of their true neighbours say how far a search must go to find ``recall`` of
them. Similarities are computed from the vectors themselves. A cell with many
vectors or visitors is split, and every part of one meets every part of the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint

CELL_SIZE = 4096
MOST_CELLS = 4096
#: Vectors of one length that the centres are fitted on, and those that measure how many cells to search.
FITTED, MEASURED = 100_000, 500
#: Visitors of a part of a cell, and similarities that a task holds at once.
VISITORS, SIMILARITIES = 65_536, 1 << 20


def directions(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of very large or small numbers don't fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, length) of the rows whose vector has finite elements only and is not zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col(id_col).alias("id"), vector.alias("vector"), F.size(vector).alias("length"))
    return found.where(finite & F.exists(vector, lambda x: x != 0))


def in_steps(rows: np.ndarray, others: int) -> Iterator[np.ndarray]:
    """``rows`` in parts whose similarities to so many ``others`` can be held at once."""
    step = max(1, SIMILARITIES // max(1, others))
    return (rows[at : at + step] for at in range(0, len(rows), step))


def most_similar(queries: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(rows of queries, rows of others, similarities) of the ``most`` most similar ``others`` of each query; both are (ids, directions)."""
    ids, points = others
    step = max(1, SIMILARITIES // len(ids))
    for at in range(0, len(queries[0]), step):
        alike = queries[1][at : at + step] @ points.T
        alike[queries[0][at : at + step, None] == ids] = -2
        best = np.argpartition(-alike, most - 1, axis=1)[:, :most] if len(ids) > most else np.tile(np.arange(len(ids)), (len(alike), 1))
        values = np.take_along_axis(alike, best, axis=1)
        rows, places = np.nonzero(values > -2)
        yield at + rows, best[rows, places], values[rows, places]


def fit_centres(vectors: DataFrame, cells: int, seed: int) -> np.ndarray:
    """Directions of ``cells`` centres of the ``vectors``, from a sample of about ``FITTED``."""
    share = min(1.0, FITTED / vectors.count())
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    means = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=seed, featuresCol="features")
    centres = np.array(means.fit(sample.select(array_to_vector("vector").alias("features"))).clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def cells_to_search(vectors: DataFrame, centres: np.ndarray, most: int, recall: float) -> int:
    """How many of the closest cells hold ``recall`` of the ``most`` nearest neighbours, by comparing a sample with all vectors."""
    share = min(1.0, MEASURED / vectors.count())
    asked = vectors.where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("id", "vector").toArrow()
    if not len(asked):
        return len(centres)
    queries = (asked["id"].to_numpy(), directions(asked["vector"].combine_chunks()))
    shared = vectors.sparkSession.sparkContext.broadcast((queries, centres))

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, centres = shared.value
        order = np.argsort(np.argsort(-(asked[1] @ centres.T), axis=1), axis=1)
        for batch in batches:
            if batch.num_rows:
                points = directions(batch.column(1))
                cell = (points @ centres.T).argmax(1)
                for rows, others, values in most_similar(asked, (batch.column(0).to_numpy(), points), most):
                    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(values), pa.array(order[rows, cell[others]])], ["query", "alike", "place"])

    found = vectors.select("id", "vector").mapInArrow(compared, "query long, alike double, place long")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("alike")))
    places = found.withColumn("rank", best).where(F.col("rank") <= most).groupBy("place").count().collect()
    reached = np.cumsum(np.bincount([r.place for r in places], [r["count"] for r in places], minlength=len(centres)))
    return int(np.searchsorted(reached, recall * reached[-1] - 1e-9)) + 1


def nearest_neighbours(
    rows: DataFrame, id_col: str = "id", vector_col: str = "embedding", most: int = 10, recall: float = 0.96, cell_size: int = CELL_SIZE, seed: int = 42
) -> DataFrame:
    """(id, rank, other_id, similarity): the ``most`` other vectors with the highest cosine similarity, for each vector.

    Vectors are compared with those of equal length. Null, empty and zero vectors and those with null, infinite or NaN
    elements are left out. About ``recall`` of the rows are true neighbours, all if there are at most ``cell_size``
    vectors of a length. Ids are whole numbers and different.
    """
    vectors = checkpoint(usable_vectors(rows, id_col, vector_col))
    plans = {}
    for length, n in vectors.groupBy("length").count().where(F.col("count") > cell_size).collect():
        alike = vectors.where(F.col("length") == length)
        centres = fit_centres(alike, min(MOST_CELLS, math.ceil(n / cell_size)), seed)
        plans[length] = (centres, cells_to_search(alike, centres, most, recall))
    shared = vectors.sparkSession.sparkContext.broadcast(plans)

    @F.arrow_udf("array<int>")
    def closest_cells(column: pa.Array) -> pa.Array:
        lengths, cells = np.diff(column.offsets.to_numpy()), np.empty(len(column), object)
        for length in np.unique(lengths).tolist():
            here = np.flatnonzero(lengths == length)
            centres, searched = shared.value.get(length, (np.zeros((1, length)), 1))
            for some in in_steps(here, len(centres)):
                order = np.argsort(-(directions(column.take(pa.array(some))) @ centres.T), axis=1)[:, :searched]
                for row, found in zip(some, order.astype(np.int32)):
                    cells[row] = found
        return pa.array(cells, pa.list_(pa.int32()))

    dealt = checkpoint(vectors.withColumn("cells", closest_cells("vector")))
    homes = dealt.withColumn("cell", F.col("cells")[0]).drop("cells")
    visits = dealt.withColumn("cell", F.explode("cells")).drop("cells")
    # One row for each cell.
    visitors = visits.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / VISITORS).cast("int").alias("shifts"))
    sizes = homes.groupBy("length", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * cell_size)).cast("int").alias("parts")).join(visitors, ["length", "cell"])
    sizes = checkpoint(sizes)
    one_of = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    each_of = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    homes = homes.join(sizes, ["length", "cell"]).withColumn("part", one_of("parts")).withColumn("shift", each_of("shifts"))
    visits = visits.join(sizes, ["length", "cell"]).withColumn("part", each_of("parts")).withColumn("shift", one_of("shifts"))
    meetings = homes.withColumn("visits", F.lit(False)).unionByName(visits.withColumn("visits", F.lit(True)))

    def searched(table: pa.Table) -> pa.Table:
        visits, ids, vectors = table["visits"].to_numpy(), table["id"].to_numpy(), table["vector"]
        here, there = np.flatnonzero(visits), np.flatnonzero(~visits)
        found = [pa.schema([("id", pa.int64()), ("other_id", pa.int64()), ("similarity", pa.float64())]).empty_table()]
        if len(there):
            of = lambda places: (ids[places], directions(vectors.take(pa.array(places)).combine_chunks()))
            homes = of(there)
            for some in in_steps(here, len(there)):
                for mine, others, values in most_similar(of(some), homes, most):
                    found.append(pa.table({"id": ids[some[mine]], "other_id": ids[there[others]], "similarity": values}))
        return pa.concat_tables(found)

    columns = meetings.select("length", "cell", "part", "shift", "visits", F.col("id").cast("long").alias("id"), "vector")
    pairs = columns.groupBy("length", "cell", "part", "shift").applyInArrow(searched, "id long, other_id long, similarity double")
    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id"))
    ranked = pairs.withColumn("rank", best).where(F.col("rank") <= most)
    return ranked.select(F.col("id").alias(id_col), "rank", "other_id", F.least("similarity", F.lit(1.0)).alias("similarity"))

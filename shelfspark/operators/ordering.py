"""Global positions and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. The
helpers here give the same result -- the 1-based position of every row in a
total order plus running sums -- with the work spread over many tasks:

1. Spark's range partitioning deals the rows into buckets of about
   ``rows_per_bucket`` rows, so their number grows with the data;
2. a window partitioned by bucket numbers rows and accumulates inside the bucket;
3. one row per bucket says what lies before it, which makes the results global.

Buckets are quantiles of the keys, so a key that repeats heavily cannot make
one bucket large as long as the order is total (callers add a unique
tie-breaker). The input is checkpointed first because it is read several times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint

# One order key: (column name, ascending?).
OrderKey = tuple[str, bool]


def _sort_exprs(order: Sequence[OrderKey]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def sequence(
    df: DataFrame,
    order: Sequence[OrderKey],
    sums: Sequence[str] = (),
    position_col: str = "seq",
    rows_per_bucket: int = 250_000,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``position_col`` (1-based, in ``order``), running sums ``cum_<c>`` and running maxima ``top_<c>``.

    ``order`` must be total (no two rows with equal keys) for a deterministic
    position; key columns must not be null.
    """
    base = checkpoint(df)
    buckets = max(1, math.ceil(base.count() / rows_per_bucket))
    keys = _sort_exprs(order)
    if buckets > 1:
        dealt = base.repartitionByRange(buckets, *keys)
        base = checkpoint(dealt.withColumn("_bucket", F.spark_partition_id()))
    else:
        base = base.withColumn("_bucket", F.lit(0))

    running = Window.partitionBy("_bucket").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Per result: its value inside the bucket, and the bucket's own total.
    inside = {position_col: F.count(F.lit(1)).over(running)}
    inside |= {f"cum_{c}": F.sum(c).over(running) for c in sums}
    inside |= {f"top_{c}": F.max(c).over(running) for c in maxima}
    out = base.select("*", *[value.alias(name) for name, value in inside.items()])
    if buckets == 1:
        return out.drop("_bucket")

    totals = base.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias(f"_{position_col}"),
        *[F.sum(c).alias(f"_cum_{c}") for c in sums],
        *[F.max(c).alias(f"_top_{c}") for c in maxima],
    )
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "_bucket",
        *[(F.max if name.startswith("top_") else F.sum)(f"_{name}").over(earlier).alias(f"_{name}") for name in inside],
    )
    joined = out.join(before, "_bucket")
    whole = {
        name: F.greatest(name, f"_{name}") if name.startswith("top_") else F.col(name) + F.coalesce(f"_{name}", F.lit(0))
        for name in inside
    }
    return joined.select(*df.columns, *[value.alias(name) for name, value in whole.items()])


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[OrderKey],
    position_col: str = "seq",
    **kwargs,
) -> DataFrame:
    """1-based position of each row inside its group, ordered by ``order``.

    Works when one group holds most rows: the rows are numbered in the global
    order (group, order) and each group's first position is subtracted.
    """
    full_order = [(g, True) for g in group] + list(order)
    numbered = sequence(df, full_order, position_col="_gseq", **kwargs)
    starts = numbered.groupBy(*group).agg(F.min("_gseq").alias("_start"))
    return (
        numbered.join(starts, list(group))
        .withColumn(position_col, F.col("_gseq") - F.col("_start") + 1)
        .drop("_gseq", "_start")
    )

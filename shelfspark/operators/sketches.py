"""Approximate counts for very large inputs, by the same method at every size.

* Heavy books: a frequent-items sketch over all rows. It merges across tasks and
  has a fixed size, so the full per-book count is never built.
* Readers per book: books with few rows are counted exactly, from their distinct
  (book, reader) pairs. The others get HyperLogLog++ (``approx_count_distinct``), whose
  fixed memory per book would be far too much for every little-read one. Those with a
  small estimate are counted exactly as well.
* Document frequency: every document is counted, one group-by on the term with
  partial sums in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint

#: Keys that the sketch tracks. Its counts are off by less than 0.03% of the rows.
TRACKED = 16_384
#: Rows of one key that a task puts into a sketch at most, more or less.
ROWS_PER_PART = 250_000


def heavy_hitters(rows: DataFrame, key: str, min_share: float = 0.001, drop_share: float = 0.0005) -> DataFrame:
    """(key, n_est) for every key with share >= ``min_share``, none below ``drop_share``.

    The sketch's error must be under half the gap between the two shares; ``TRACKED`` keys allow 0.0005.
    """
    top = F.expr(f"approx_top_k(`{key}`, {int(1 / drop_share)}, {TRACKED})")
    found = rows.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    each = found.select("total", F.explode("top").alias("found"))
    threshold = F.lit((min_share + drop_share) / 2) * F.col("total")
    return each.where(F.col("found.count") >= threshold).select(
        F.col("found.item").alias(key), F.col("found.count").alias("n_est")
    )


def distinct_per_key(
    rows: DataFrame, key: str, value: str, rsd: float = 0.01, exact_below: int = 100
) -> DataFrame:
    """(key, estimate) of distinct ``value`` per ``key``; exact when the count is small.

    Only keys with at least ``2 * exact_below`` rows get a sketch. Those whose sketch estimate is under
    ``4 * exact_below`` (far beyond the sketch error for such counts) are recounted exactly.
    """
    sizes = checkpoint(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")))
    large = sizes.where(F.col("_rows") >= 2 * exact_below)
    # Each task gets few keys, so it holds few sketches at once. A key with very many rows goes to several tasks.
    part = F.pmod(F.xxhash64(value), F.ceil(F.col("_rows") / ROWS_PER_PART))
    dealt = rows.select(key, value).join(large, key).withColumn("_part", part).repartition(key, "_part")
    sketch = checkpoint(dealt.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("_est")))
    small = sizes.select(key).join(sketch.where(F.col("_est") >= 4 * exact_below), key, "left_anti")
    exact = (
        rows.select(key, value)
        .join(small, key, "left_semi")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("_exact"))
    )
    return sizes.select(key).join(sketch, key, "left").join(exact, key, "left").select(
        key, F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("estimate")
    )


def document_frequency(docs: DataFrame, terms: str, min_share: float = 0.001, drop_share: float = 0.0005) -> DataFrame:
    """(term, df_est) of the terms that enough rows of ``docs`` have in their array column ``terms``."""
    counted = docs.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df_est"))
    return counted.where(F.col("df_est") >= (min_share + drop_share) / 2 * docs.count())

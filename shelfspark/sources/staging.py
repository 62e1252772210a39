"""Staging of the cleaned ratings as a Parquet table, reused while the source is unchanged.

Each state of the source has a folder of its own below ``stage_dir``, named by a digest of path,
size and modification time of all source files. Spark writes ``_SUCCESS`` there once every part is in
place, so a run that was stopped half-way is done again, and older states stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import path_exists
from shelfspark.sources.ratings import valid_ratings
from shelfspark.sources.tables import RATINGS_SCHEMA


def source_digest(spark: SparkSession, source: str) -> str:
    """A name for the present state of the files below ``source``, whose content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    state = ["path", "length", "modificationTime"]
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), *state)) for seed in (0, 1)]
    count, *found = files.select(*state).agg(F.count(F.lit(1)), *digests).first()
    return "-".join(f"{(value or 0) & (1 << 64) - 1:016x}" for value in (count, *found))


def clean_ratings(spark: SparkSession, source: str) -> DataFrame:
    """user_id, item_id, rating, ts of the valid rows of a ratings source."""
    return valid_ratings(spark.read.schema(RATINGS_SCHEMA).parquet(source)).select("user_id", "item_id", "rating", "ts")


def stage_ratings(spark: SparkSession, source: str, stage_dir: str, enabled: bool = True) -> tuple[DataFrame, str]:
    """Cleaned ratings of ``source`` and how they were obtained: 'direct', 'reused' or 'staged'."""
    if not enabled:
        return clean_ratings(spark, source), "direct"
    folder = f"{stage_dir}/{source_digest(spark, source)}"
    reused = path_exists(spark, f"{folder}/_SUCCESS")
    if not reused:
        clean_ratings(spark, source).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder), "reused" if reused else "staged"

"""Reading the corpus tables, and small column helpers the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(table_path(data_dir, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty.

    ``lower`` is several times faster than ``translate`` and does the same to pure ASCII.
    """
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.coalesce(F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower())), F.lit(""))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model here learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``rows``, or all if there are fewer, chosen by a hash of ``key`` and so the same each time."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))

"""Review lines to typed review records.

Each raw line is one Python dict literal. Parsing is the one step that needs
Python: it runs as an Arrow-batched pandas UDF over the line column, in
parallel over all partitions, and returns a struct that the rest of the job
handles with built-in expressions. The parser module is shipped to workers
by value.

A *record* is a line that parses. A record is *kept* when its ``review_text``
is a string (empty text included). ``category`` is the ``genre`` key, absent
for test reviews.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from shelfspark.session import spread
from shelfspark.sources import literal
from shelfspark.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[literal.__name__])

PARSED_TYPE = T.StructType(
    [
        T.StructField("is_record", T.BooleanType()),
        T.StructField("has_text_key", T.BooleanType()),
        T.StructField("text_is_none", T.BooleanType()),
        T.StructField("text_is_string", T.BooleanType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


@pandas_udf(PARSED_TYPE)
def parse_review_line(lines):
    return literal.parse_lines(lines)


# Spark repeats a deterministic function below each filter on its result, and would parse every line twice.
parse_review_line = parse_review_line.asNondeterministic()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its parse result flattened into columns.

    Columns: line_no, split, is_record, has_text_key, text_is_none, text_is_string,
    user_id, review_id, review_text, category.
    """
    parsed = lines.select("line_no", "split", parse_review_line(F.col("line")).alias("p"))
    return parsed.select("line_no", "split", "p.*")


def review_records(parsed: DataFrame) -> DataFrame:
    """Kept records: lines that parse and whose review_text is a string."""
    return parsed.where(F.col("is_record") & F.col("text_is_string")).select(
        "line_no", "split", "user_id", "review_id", "review_text", "category"
    )


def read_review_lines(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Raw lines (of one ``split`` if given), spread over the cluster: parsing and tokenising run before any shuffle."""
    lines = read_table(spark, data_dir, "review_lines")
    return spread(lines if split is None else lines.where(F.col("split") == split))


def parsed_lines(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Parsed lines. To have one split only, name it: a filter on the result comes after the parser."""
    return parse_lines(read_review_lines(spark, data_dir, split))


def parsed_reviews(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Review records of a data folder (train and test, or one ``split``)."""
    return review_records(parsed_lines(spark, data_dir, split))


def parse_counts(parsed: DataFrame) -> dict[str, int]:
    """Lines skipped as malformed and records dropped for missing text."""
    row = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_record")).alias("malformed"),
        F.count_if(F.col("is_record") & ~F.col("text_is_string")).alias("no_text"),
    ).first()
    return {k: int(row[k]) for k in ("lines", "malformed", "no_text")}


def review_line_report(parsed: DataFrame) -> DataFrame:
    """Lines per (split, outcome) with distinct and repeated review ids.

    outcome: 'malformed' (not a dict literal), 'no_text' (no review_text key,
    or None), 'ok'. Review ids are counted per (split, outcome) after a
    per-id aggregate, so a repeated id never gathers its lines in one task.
    """
    outcome = (
        F.when(~F.col("is_record"), F.lit("malformed"))
        .when(~F.col("has_text_key") | F.col("text_is_none"), F.lit("no_text"))
        .otherwise(F.lit("ok"))
    )
    labelled = parsed.select(
        "split",
        outcome.alias("outcome"),
        F.when(F.col("is_record"), F.col("review_id")).alias("review_id"),
    )
    per_id = labelled.groupBy("split", "outcome", "review_id").agg(F.count(F.lit(1)).alias("c"))
    return per_id.groupBy("split", "outcome").agg(
        F.sum("c").cast("bigint").alias("lines"),
        F.count("review_id").cast("bigint").alias("distinct_review_ids"),
        F.count_if(F.col("review_id").isNotNull() & (F.col("c") > 1)).cast("bigint").alias("repeated_review_ids"),
    )


def parse_review_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records of a data folder.

    Skipped lines and dropped records are counted as the records are read, with no second pass;
    Spark reports them as the observed metrics ``review_lines``.
    """
    counted = parsed_lines(spark, data_dir).observe(
        "review_lines",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_record")).alias("malformed"),
        F.count_if(F.col("is_record") & ~F.col("text_is_string")).alias("no_text"),
    )
    return review_records(counted)


def review_line_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_line_report(parsed_lines(spark, data_dir))

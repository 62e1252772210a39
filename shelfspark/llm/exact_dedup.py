"""Exact deduplication that keeps one row of every group of equal texts.

Copies are combined in three stages, and each compares the full text, never the
digest alone:

1. inside a task, before anything is shuffled;
2. per (digest, salt), so that the copies of one hot text meet in several tasks;
3. per digest, over the few winners that the salts have left.

The winners then go back to the rows by (digest, salt) as well, and only groups
with more than one row take part in that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.corpus import lower_ascii

SALTS = 8


def equal_text_groups(rows: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) per distinct text of ``rows`` (id, digest, salt, body).

    Two texts under one digest would make a group ambiguous, so that stops the job.
    """
    salted = rows.groupBy("digest", "salt", "body").agg(F.max("id").alias("best"), F.count(F.lit(1)).alias("n"))
    texts = salted.groupBy("digest", "body").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    groups = texts.groupBy("digest").agg(
        F.max("best").alias("keep_id"), F.sum("n").alias("group_size"), F.count(F.lit(1)).alias("texts")
    )
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    return groups.select(
        "digest", "keep_id", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(clash.cast("long")).alias("group_size")
    )


def deduplicate_exact(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest: Column | None = None
) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they match after lower-casing A-Z. The row with the largest
    id of a group stays. A null text counts as empty. A null id loses to any other; a
    group of null ids only has a null ``keep_id``. Rows that repeat an id and its text
    are copies of each other: each counts, and all of them carry the same decision.
    An empty table gives an empty result. Other columns of ``docs`` are not read.

    ``digest`` replaces the SHA-256 of the column ``body`` and must tell texts apart.
    """
    body = lower_ascii(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"), body.alias("body"), F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).cast("int").alias("salt")
    )
    # A digest that can't be null spares Spark a null check, which would compute it a second time.
    rows = rows.withColumn("digest", F.coalesce(F.sha2("body", 256) if digest is None else digest, F.lit("")))
    copied = equal_text_groups(rows).where("group_size > 1")
    copied = copied.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.select("id", "digest", "salt").join(copied, ["digest", "salt"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )

"""Removing passages of whole lines that a corpus repeats.

A passage is a run of lines with ``MIN_WORDS`` words or more together. Every line opens
the shortest passage that starts with it and closes the shortest that ends with it. Any
longer run of lines that two documents share is covered by such short passages from its
first line to its last, so grouping these by their full text over the corpus finds the
whole run, however its lines are broken and whatever stands around it.

The document with the smallest id keeps its copy, every other loses it, and a document
that repeats a passage keeps the first. Blank lines belong to the line before them and
don't count when passages are compared. A line of ``MIN_WORDS`` words is a passage by itself
and compared as such; within longer passages its SHA-256 digest stands for it, which spares
shuffling it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
SALTS = 8


def split_lines(text: Column) -> Column:
    """The lines of ``text``, each with the blank lines after it; joined by line breaks they give ``text`` back."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def cut_into_chunks(text: Column, min_words: int = MIN_WORDS) -> Column:
    """``split_lines`` as an array of (text, line, words): ``line`` is without the blank lines, ``words`` counts to ``min_words``."""
    enough = rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S"  # far cheaper than counting all words of a long line

    def described(chunk: Column) -> Column:
        line = F.substring_index(chunk, "\n", 1)
        words = F.when(line.rlike(enough), min_words).otherwise(F.regexp_count(line, F.lit(r"\S+")))
        return F.struct(chunk.alias("text"), line.alias("line"), words.alias("words"))

    return F.transform(split_lines(text), described)


def shortest_passages(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The passages that the lines of ``text`` open and close, an array of (start, size, text), each once.

    In passages of several lines, digests stand for the lines that are passages by themselves.
    """

    def reach(chunks: Column) -> Column:
        """(size, words) of the fewest first ones of ``chunks`` that have ``min_words`` together, or of all."""
        none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("words"))
        more = lambda got, chunk: F.struct((got.size + 1).alias("size"), (got.words + chunk.words).alias("words"))
        return F.aggregate(chunks, none, lambda got, chunk: F.when(got.words >= min_words, got).otherwise(more(got, chunk)))

    def passage(chunks: Column, start: Column, size: Column) -> Column:
        digest = lambda line: F.concat(F.lit("\n"), F.base64(F.unhex(F.sha2(line, 256))))  # no line holds a break, so none looks like this
        brief = lambda chunk: F.when(chunk.words >= min_words, digest(chunk.line)).otherwise(chunk.line)
        lines = F.transform(F.slice(chunks, start + 1, size), brief)
        return F.struct(start.alias("start"), size.alias("size"), F.array_join(lines, "\n").alias("text"))

    # Only the first line can be blank, so ``min_words + 1`` lines always reach.
    def opened(chunks: Column, chunk: Column, i: Column) -> Column:
        found = lambda got: F.when(got.words >= min_words, passage(chunks, i, got.size))
        alone = F.struct(i.alias("start"), F.lit(1).alias("size"), chunk.line.alias("text"))
        ahead = F.transform(F.array(reach(F.slice(chunks, i + 1, F.lit(min_words + 1)))), found)
        return F.when(chunk.words >= min_words, alone).otherwise(F.get(ahead, F.lit(0)))

    # A passage that falls short without its last line is the one that its first line opens.
    def closed(chunks: Column, chunk: Column, i: Column) -> Column:
        start = F.greatest(i - min_words, F.lit(0))
        found = lambda got: F.when(got.words - chunk.words >= min_words, passage(chunks, i - got.size + 1, got.size))
        behind = F.transform(F.array(reach(F.reverse(F.slice(chunks, start + 1, i - start + 1)))), found)
        return F.when(chunk.words < min_words, F.get(behind, F.lit(0)))

    # Lambdas over an array of one bind a value once, where a plain expression would be computed at each use.
    def passages(chunks: Column) -> Column:
        both = F.transform(chunks, lambda chunk, i: F.array(opened(chunks, chunk, i), closed(chunks, chunk, i)))
        return F.array_compact(F.flatten(both))

    return F.flatten(F.transform(F.array(cut_into_chunks(text, min_words)), passages))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``; every row and column stays.

    Null texts stay null, and a text whose lines all go becomes empty. Rows that share an id
    count as one document and don't remove each other's passages. Passages found only in rows without an id
    stay. An empty table gives an empty result, and columns of any name pass through.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("version"),
    )
    whole = F.col("row")[text_col]
    met = rows.select("id", "version", F.explode(shortest_passages(whole, min_words)).alias("passage")).select("id", "version", "passage.*")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    same_text = met.groupBy("text").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    repeated = same_text.where("n > 1").select(digest, "first_id").groupBy("digest").agg(
        F.min("first_id").alias("first_id"), F.count(F.lit(1)).alias("texts")
    )
    clash = F.raise_error(F.concat(F.lit("different passages share the digest "), F.hex("digest"))).cast("long")
    repeated = repeated.select("digest", "first_id", F.when(F.col("texts") == 1, F.lit(1)).otherwise(clash).alias("texts"))
    salted = repeated.where("texts = 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("id", "version"), F.lit(SALTS)).cast("int")
    copies = met.select("id", "version", "start", "size", digest, salt.alias("salt")).join(salted, ["digest", "salt"])
    other = ~F.col("first_id").eqNullSafe(F.col("id"))
    copies = copies.groupBy("id", "version", "digest", "size", other.alias("other")).agg(
        F.min("start").alias("first"), F.collect_set("start").alias("starts")
    )
    # Within one document, a copy that overlaps the first is part of it.
    again = F.filter("starts", lambda start: F.col("other") | (start >= F.col("first") + F.col("size")))
    places = F.flatten(F.transform(again, lambda start: F.sequence(start, start + F.col("size") - 1)))
    gone = copies.select("id", "version", places.alias("places")).where(F.size("places") > 0)
    gone = gone.groupBy(F.col("id").alias("gone_id"), F.col("version").alias("gone_version")).agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("gone")
    )
    same_row = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))

    def without_gone(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    left = F.get(F.transform(F.array(split_lines(whole)), without_gone), F.lit(0))
    text = F.when(F.col("gone").isNotNull(), left).otherwise(whole)
    joined = rows.join(gone, same_row, "left").withColumn("text", text)
    return joined.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])

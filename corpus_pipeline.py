"""A raw corpus made ready for training, stage by stage.

Each stage takes the documents that the one before has written and returns the documents
it keeps; the last returns their token ids. ``run`` writes every stage as Parquet below the
session's shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.corpus import read_corpus_table
from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.jobs import read_tokenizer
from shelfspark.llm.language import UNKNOWN, fit_language_model, predicted_language
from shelfspark.llm.line_dedup import deduplicate_lines
from shelfspark.llm.pieces import encode_documents
from shelfspark.llm.simhash import group_near_duplicates
from shelfspark.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages that the corpus has labels for, mixed ones too.

    Texts without letters go, and so do those with no word or letter that any of the languages has:
    all languages are then equally likely.
    """
    model = fit_language_model(docs)
    found = predicted_language(model, docs)(F.col("text"))
    even = 1 / len(model.languages) + 1e-6 if len(model.languages) > 1 else 0.0
    return docs.where((found.lang != UNKNOWN) & (found.score > even))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of lines that an earlier one has; ``n_chars`` follows the text."""
    kept = deduplicate_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row repeats.

    Documents without an id can't be told apart and all stay.
    """
    groups = group_near_duplicates(docs, words_per_shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    leaking = leaks.select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["leaking_id"]), "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids): the SentencePiece ids of each document."""
    return encode_documents(docs, read_tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

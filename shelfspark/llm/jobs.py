"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import (
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    line_dedup,
    packing,
    pieces,
    quality,
    quality_rules,
    simhash,
    url_filter,
)
from shelfspark.llm.corpus import bounded_sample, is_held_out, read_corpus_table
from shelfspark.session import checkpoint

#: Documents labelled as good that show what a trusted text is like; their ids are broadcast.
TRUSTED_DOCUMENTS = 100_000
#: Sections of the crawl that are known to be wanted or not.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, for each document."""
    return exact_dedup.deduplicate_exact(read_corpus_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return simhash.group_near_duplicates(docs, words_per_shingle=4, radius=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest is marked held_out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of four fifths of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    described = checkpoint(quality.describe_texts(docs, "doc_id", "text"))
    model = quality.fit_quality_model(described.where(~is_held_out(F.col("id"))).join(labels, "id"))
    scored = quality.score_quality(described, model)
    return scored.select(F.col("id").alias("doc_id"), is_held_out(F.col("id")).alias("held_out"), "score", "predicted")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of every document's SentencePiece ids and of the text they decode to."""
    model = read_tokenizer("piece_bpe_32k.model", tokenizer_dir)
    return pieces.encoding_digests(read_corpus_table(spark, data_dir, "documents"), model)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the passages of lines that an earlier one has."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.deduplicate_lines(docs)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as token ids, packed into sequences of 2048."""
    ranks = read_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"), ranks, end_id=50256)


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark passages, where, and with how many edits."""
    docs, benchmark = (read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(docs, benchmark)


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules; those labelled as good are the trusted ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_corpus_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    trusted = bounded_sample(good, "doc_id", TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(True))
    ratios = quality_rules.fit_resemblance(docs.join(F.broadcast(trusted), "doc_id", "left"), F.col("trusted"))
    return quality_rules.apply_quality_rules(docs, ratios)


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, benchmark = (read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return lexical_search.rank_documents(docs, benchmark)

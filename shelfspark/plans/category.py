"""The category task: which genre is a review about?

Whole job: parse review lines -> training records with a genre -> TF-IDF
vocabulary and vectors -> class-weighted multinomial logistic regression ->
one genre code per (pair, matching test review); a pair whose review has
no record is classified from empty text. The other functions expose the
text features and the keyword baseline's quality.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Word2Vec
from pyspark.sql import Window
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.keywords import keyword_genre
from shelfspark.functions.text import clean_text
from shelfspark.operators import sketches
from shelfspark.operators import text as tx
from shelfspark.operators.classify import CategoryModel, fit_category_model, fit_category_svc, fit_embedding_model, load_category_model
from shelfspark.operators.metrics import classification_summary
from shelfspark.plans.common import publish
from shelfspark.session import checkpoint, path_exists
from shelfspark.sources.pairs import read_review_pairs
from shelfspark.sources.reviews import parsed_lines, parsed_reviews
from shelfspark.sources.tables import read_table

REVIEWS_PER_PARTITION = 50_000


def records_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed review records, materialised once so the Python parser runs once."""
    return checkpoint(parsed_reviews(spark, data_dir))


def genres_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records without their text, for jobs that need the genre only."""
    return checkpoint(parsed_reviews(spark, data_dir, "train").select("line_no", "user_id", "category"))


def train_of(records: DataFrame) -> DataFrame:
    return records.where(F.col("split") == "train")


def test_of(records: DataFrame) -> DataFrame:
    return records.where(F.col("split") == "test")


def pairs_with_text(spark: SparkSession, data_dir: str, records: DataFrame) -> DataFrame:
    """Category pairs joined to their test records; unmatched pairs get ''."""
    return tx.attach_review_text(read_review_pairs(spark, data_dir), test_of(records))


def predict_category(spark: SparkSession, data_dir: str, output_dir: str | None = None, **fit_kwargs) -> DataFrame:
    records = records_of(spark, data_dir)
    model = fit_category_model(train_of(records), read_table(spark, data_dir, "genre_codes"), **fit_kwargs)
    scored = model.predict(pairs_with_text(spark, data_dir, records))
    out = scored.select(
        "pair_no",
        F.col("user_id").alias("userID"),
        F.col("review_id").alias("reviewID"),
        F.col("genre_id").cast("int").alias("prediction"),
    )
    return publish(out, "category", output_dir)


def saved_category_model(spark: SparkSession, data_dir: str, model_dir: str, **fit_kwargs) -> CategoryModel:
    """The genre model stored in ``model_dir``; only if there is none yet, it is trained on ``data_dir`` and stored."""
    if not path_exists(spark, f"{model_dir}/codes/_SUCCESS"):
        train = train_of(records_of(spark, data_dir))
        fit_category_model(train, read_table(spark, data_dir, "genre_codes"), **fit_kwargs).save(model_dir)
    return load_category_model(spark, model_dir)


def category_model_job(spark: SparkSession, data_dir: str, **fit_kwargs) -> DataFrame:
    """line_no, review_id, genre_id and its probability for every test record."""
    records = records_of(spark, data_dir)
    model = fit_category_model(train_of(records), read_table(spark, data_dir, "genre_codes"), **fit_kwargs)
    return model.predict(test_of(records)).select(
        "line_no", "review_id", F.col("genre_id").cast("int").alias("genre_id"), "prob"
    )


def category_svc_job(spark: SparkSession, data_dir: str, **fit_kwargs) -> DataFrame:
    records = records_of(spark, data_dir)
    model = fit_category_svc(train_of(records), read_table(spark, data_dir, "genre_codes"), **fit_kwargs)
    scored = model.predict(pairs_with_text(spark, data_dir, records))
    return scored.select("pair_no", "review_id", F.col("genre_id").cast("int").alias("prediction"))


def sentence_embeddings(records: DataFrame, size: int = 64, seed: int = 42, max_words: int = 100_000) -> DataFrame:
    """Adds ``embedding``: the mean Word2Vec vector of the review's tokens.

    Word2Vec is fitted with MLlib on the tokens of all given records; the
    document vector is MLlib's average of its word vectors. Words must occur twice, and more
    often if over ``max_words`` do, as the driver holds the vocabulary. Each partition of
    about ``REVIEWS_PER_PARTITION`` reviews trains its own vectors, which MLlib then averages.
    """
    tokens = tx.term_arrays(records, stop_words=[]).withColumn(
        "words", F.filter(F.col("terms"), lambda t: ~F.contains(t, F.lit(" ")))
    )
    counts = tokens.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = counts.orderBy(F.desc("n")).offset(max_words).select("n").first()
    w2v = Word2Vec(
        vectorSize=size,
        minCount=rarest["n"] + 1 if rarest else 2,
        numPartitions=math.ceil(tokens.count() / REVIEWS_PER_PARTITION) or 1,
        seed=seed,
        inputCol="words",
        outputCol="_vec",
        maxIter=1,
    )
    model = w2v.fit(tokens)
    from pyspark.ml.functions import vector_to_array

    return model.transform(tokens).withColumn("embedding", vector_to_array(F.col("_vec"))).drop(
        "terms", "words", "_vec"
    )


def category_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre per test record from a classifier on review embeddings."""
    records = records_of(spark, data_dir)
    embedded = checkpoint(sentence_embeddings(records))
    model = fit_embedding_model(train_of(embedded), read_table(spark, data_dir, "genre_codes"))
    return model.predict(test_of(embedded)).select(
        "line_no", "review_id", F.col("genre_id").cast("int").alias("genre_id"), "prob"
    )


def clean_review_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every line that parses and has a review_text key."""
    parsed = parsed_lines(spark, data_dir)
    return parsed.where(F.col("is_record") & F.col("has_text_key")).select(
        "line_no", "review_id", clean_text(F.col("review_text")).alias("clean")
    )


def review_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.review_terms(records_of(spark, data_dir))


def text_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.text_vocabulary(train_of(records_of(spark, data_dir)))


def tfidf_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = records_of(spark, data_dir)
    vocab = checkpoint(tx.text_vocabulary(train_of(records)))
    return tx.tfidf_long(records, vocab)


def attach_review_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs_with_text(spark, data_dir, records_of(spark, data_dir))


def encode_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.encode_labels(genres_of(spark, data_dir))


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.class_weights(genres_of(spark, data_dir))


def keyword_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training records with the true code and the keyword-rule code."""
    records = train_of(records_of(spark, data_dir)).where(F.col("category").isNotNull())
    codes = read_table(spark, data_dir, "genre_codes").select(F.col("genre").alias("category"), "genre_id")
    # genre_codes has one row per genre and does not grow.
    return records.join(F.broadcast(codes), "category").select(
        "category", F.col("genre_id").alias("truth"), keyword_genre(F.col("review_text")).alias("predicted")
    )


def balanced_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = classification_summary(keyword_outcomes(spark, data_dir), "truth", "predicted")
    return summary.select("balanced_accuracy", "n")


def accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = keyword_outcomes(spark, data_dir).withColumn(
        "hit", (F.col("truth") == F.col("predicted")).cast("int")
    )
    per_genre = outcomes.groupBy(F.col("category").alias("genre")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("hit").cast("bigint").alias("correct")
    )
    overall = outcomes.agg(
        F.lit("all").alias("genre"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum("hit").cast("bigint").alias("correct"),
    )
    both = per_genre.unionByName(overall)
    return both.withColumn("accuracy", F.col("correct") / F.col("n"))


def approx_term_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of the training terms that enough reviews have."""
    return sketches.document_frequency(tx.term_arrays(train_of(records_of(spark, data_dir))), "terms")


def reader_genre_profile(train_records: DataFrame) -> DataFrame:
    """Per reader and genre: labelled reviews and their share of the reader's labelled reviews.

    Readers lean to one genre; this is that lean as a reader-level feature.
    Reviews are counted per (reader, genre) first, so the per-reader total
    sums at most one row per genre.
    """
    labelled = train_records.where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    per = labelled.groupBy("user_id", "category").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("user_id"))
    return per.select("user_id", "category", "reviews", (F.col("reviews") / total).alias("share"))


def reader_genre_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reader_genre_profile(genres_of(spark, data_dir))

"""Language and quality models on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfspark.llm import language, quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["sch", "ung", "ein", "pf"], "cc": ["eau", "ée", "oi", "ment"]}


def made_up_text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    schema = "doc_id long, text string, lang string, score string"
    rows = [(i, made_up_text(rng, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = language.fit_language_model(spark.createDataFrame(rows[:90] + [(0, None, "aa", ""), (0, "t", None, "")], schema))
    odd = [(900, None, "", ""), (901, "12 !?", "", ""), (902, "", "", ""), (903, "中文字", "", ""), (904, "ka" * 50_000, "", "")]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows[90:] + odd, schema), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows[90:])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[900].score == 0
    assert got[903].lang_pred in SYLLABLES and abs(got[903].score - 1 / 3) < 1e-9
    assert got[904].lang_pred == "aa" and 0 <= got[904].score <= 1


def test_rare_languages_are_learned_from_a_large_table(spark):
    common = spark.range(60_000).select(F.concat(F.lit("mala kato "), F.col("id")).alias("text"), F.lit("common").alias("lang"))
    copies = spark.range(20_000).select(F.lit("zuzu wiwi").alias("text"), F.lit("copies").alias("lang"))
    rare = [(f"{letter * 3} {letter * 5} " * 10, f"rare {letter}") for letter in "бгджλπσω"]
    model = language.fit_language_model(common.union(copies).union(spark.createDataFrame(rare, "text string, lang string")))
    assert model.languages == sorted(["common", "copies"] + [lang for _, lang in rare])
    docs = spark.createDataFrame(list(enumerate(text for text, _ in rare)), "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert got == dict(enumerate(lang for _, lang in rare))


def test_long_words_are_learned_like_short_ones(spark):
    word = "kalomi\U00010428ten" * 60
    rows = [(word, "aa"), ("schungein " * 20, "bb"), ("z" * 300_000, "cc")]
    learned = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    row = learned.vectors[learned.grams["lomi\U00010428"]]
    assert row.argmax() == learned.languages.index("aa") and "zzzzz" in learned.grams
    marked = f" {word} ".lower()
    grams = {marked[i : i + size] for size in range(1, 6) for i in range(len(marked) - size + 1)}
    assert grams <= learned.grams.keys()


def test_language_without_training_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit_language_model(empty)
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert tuple(language.identify_languages(docs, model).first()) == (1, "und", 0.0)


def test_unknown_words_fall_back_to_shorter_grams():
    grams = {"abcde": 0, "xyz": 1}
    model = language.LanguageModel("k", ["p", "q"], np.log([0.5, 0.5]), {}, grams, np.log([[0.9, 0.1], [0.1, 0.9]]))
    scorer = language.LanguageScorer(model)
    assert scorer.parts("abcde") == [0] and scorer.parts("wxyz") == [1] and scorer.parts("mmm") == [-1]
    assert scorer.predict("abcde")[0] == "p" and scorer.predict("wxyz")[0] == "q"


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    good = [made_up_text(rng, "aa", rng.randint(5, 80)) + "." for _ in range(200)]
    bad = [" | ".join(made_up_text(rng, "aa", 1) for _ in range(rng.randint(8, 80))) for _ in range(200)]
    rows = [(i, text, int(i < 200)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    described = quality.describe_texts(docs, "doc_id", "text").join(docs.select(F.col("doc_id").alias("id"), "label"), "id")
    model = quality.fit_quality_model(described.where("id % 2 = 0"))
    scored = quality.score_quality(described.where("id % 2 = 1").select("id", "stats"), model).collect()
    assert sum(r.predicted == int(r.id < 200) for r in scored) >= 0.97 * len(scored)


def test_scores_are_the_difference_of_two_normal_densities():
    rng = np.random.default_rng(0)
    k = len(quality.STATISTICS)
    spread = [a @ a.T + np.eye(k) for a in rng.normal(size=(2, k, k))]
    means, x = rng.normal(size=(2, k)), rng.normal(size=(5, k))
    density = [np.log(p) - 0.5 * np.linalg.slogdet(s)[1] - 0.5 * np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(s), x - m) for p, s, m in zip((0.3, 0.7), spread, means)]
    factors = [np.linalg.cholesky(s) for s in spread]
    offsets = [np.log(p) - np.log(np.diag(f)).sum() for p, f in zip((0.3, 0.7), factors)]
    model = quality.QualityModel(offsets, list(means), [np.linalg.inv(f) for f in factors])
    assert np.allclose(model.score(x), 1 / (1 + np.exp(density[0] - density[1])))


def test_quality_of_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x" * 100_000), (4, "é")], "doc_id long, text string")
    described = quality.describe_texts(docs, "doc_id", "text")
    model = quality.fit_quality_model(described.withColumn("label", F.lit(None).cast("int")))
    assert [r.score for r in quality.score_quality(described, model).collect()] == [0.5] * 4
    assert quality.score_quality(described.limit(0), model).count() == 0

"""Language identification: known words first, character n-grams for the others.

The model holds, per language, log frequencies of words and of character n-grams. A
word that the model knows is scored by its frequency in each language. An unknown word
is scored by its longest n-grams; if none of those is known, by the next shorter ones,
and so on. A text's scores are the sums over its words.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.llm.worker import keep_in_worker

LONGEST = 5
UNKNOWN = "und"
#: The scores of this many tokens are kept by a task before it starts afresh.
REMEMBERED = 150_000
#: Places in a string are counted from its start each time, so words longer than this are taken apart first.
LONG_WORD = 500


@dataclass
class LanguageModel:
    """``vectors[i]`` has the log frequencies of the i-th word or n-gram in each of ``languages``."""

    key: str
    languages: list[str]
    priors: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    vectors: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 3_000,
    max_words: int = 40_000,
    max_grams: int = 40_000,
) -> LanguageModel:
    """Learn from up to about ``texts_per_language`` different texts of each language, chosen by a hash of the text.

    Every language that has a text is learned, however rare it is in ``labelled``. How common a
    language is counts by all its rows. The model keeps the ``max_words`` most frequent words and ``max_grams`` n-grams of each
    language, which bounds its size. Rows with a null text or language teach nothing.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    hashed = known.select("lang", F.xxhash64("text").alias("hash")).groupBy("lang")
    found = hashed.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("hash").alias("texts"), F.min("hash").alias("least")).collect()
    counts = {r.lang: r.n for r in found}
    # The text with the least hash is always in.
    highest = {r.lang: max(r.least, int(2**64 * min(1.0, texts_per_language / max(1, r.texts))) - 2**63 - 1) for r in found}
    limits = F.from_json(F.lit(json.dumps(highest)), "map<string,bigint>")
    sample = known.where(F.xxhash64("text") <= limits[F.col("lang")]).distinct()
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("item"))
        .groupBy("lang", "item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    marked = F.concat(F.lit(" "), F.col("item"), F.lit(" "))
    cut = [_grams(marked, size) for size in range(1, LONGEST + 1)]
    grams = (
        words.select("lang", "n", F.explode(F.flatten(F.array_compact(F.array(*cut)))).alias("item"))
        .groupBy("lang", "item")
        .agg(F.sum("n").alias("n"))
    )
    rows = _most_frequent(words, max_words).withColumn("gram", F.lit(False)).unionByName(
        _most_frequent(grams, max_grams).withColumn("gram", F.lit(True))
    ).toPandas()
    languages = sorted(counts)
    column = {lang: i for i, lang in enumerate(languages)}
    tables, vectors = [], [np.zeros((0, len(languages)))]
    for gram in (False, True):
        part = rows[rows.gram == gram]
        items = {item: i for i, item in enumerate(part["item"].unique())}
        seen = np.full((len(items), len(languages)), 0.5)
        seen[part["item"].map(items).to_numpy(int), part["lang"].map(column).to_numpy(int)] += part["n"].to_numpy(float)
        tables.append({item: i + sum(map(len, vectors)) for item, i in items.items()})
        vectors.append(np.log(seen / seen.sum(0)))
    priors = np.array([counts[x] for x in languages], float)
    return LanguageModel(uuid.uuid4().hex, languages, np.log(priors / max(1, priors.sum())), *tables, np.concatenate(vectors))


def _grams(word: Column, size: int) -> Column:
    """Every ``size`` neighbouring letters of ``word``; null if it has fewer."""
    starts = F.sequence(F.lit(1), F.char_length(word) - size + 1)
    short = F.transform(starts, lambda i: F.substring(word, i, F.lit(size)))
    letters = F.split(word, F.lit(""))
    grams = letters
    for shift in range(1, size):
        later = F.slice(letters, F.lit(shift + 1), F.size(letters))
        grams = F.zip_with(grams, later, lambda gram, letter: F.concat(gram, letter))
    long = F.slice(grams, F.lit(1), F.size(letters) - size + 1)
    return F.when(F.char_length(word) < size, None).when(F.char_length(word) <= LONG_WORD, short).otherwise(long)


def _most_frequent(items: DataFrame, most: int) -> DataFrame:
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "item")
    return items.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= most).drop("place")


class LanguageScorer:
    """Predicts languages with one model, remembering the scores of the tokens it has met.

    Most tokens of a text have been met before, so splitting at white space and one
    look-up each is nearly all the work; words are taken out of new tokens only.
    """

    NO_LETTERS = 0

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.letters = model, re.compile(r"[^\W\d_]+")
        self.vectors = np.concatenate([model.vectors, np.zeros((1, len(model.languages)))])  # the last scores what nobody knows
        self.forget()

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.rows = np.zeros((REMEMBERED, len(self.model.languages)))
        self.used = 1

    def parts(self, word: str) -> list[int]:
        """The vectors that score a word in lower case: its own if known, else its longest known n-grams."""
        row = self.model.words.get(word)
        if row is not None:
            return [row]
        marked, known = f" {word} ", self.model.grams.get
        for size in range(min(LONGEST, len(marked)), 1, -1):
            found = [row for i in range(len(marked) - size + 1) if (row := known(marked[i : i + size])) is not None]
            if found:
                return found
        return [row for letter in word if (row := known(letter)) is not None] or [-1]

    def learn(self, tokens: list[str]) -> None:
        """Score tokens met for the first time, all at once."""
        rows, weights, starts = [], [], []
        for token in tokens:
            start = len(rows)
            for word in self.letters.findall(token.lower()):
                if word.isalpha() or any(map(str.isalpha, word)):
                    parts = self.parts(word)
                    rows += parts
                    weights += [1 / len(parts)] * len(parts)
            if len(rows) > start:
                self.row_of[token] = self.used + len(starts)
                starts.append(start)
            else:
                self.row_of[token] = self.NO_LETTERS
        if starts:
            scores = self.vectors[rows] * np.array(weights)[:, None]
            self.rows[self.used : self.used + len(starts)] = np.add.reduceat(scores, starts)
            self.used += len(starts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, its probability); ``und`` and 0 for a text without letters."""
        tokens = (text or "").split()
        total, lettered = np.zeros(len(self.model.languages)), False
        for at in range(0, len(tokens), REMEMBERED // 4):
            part = tokens[at : at + REMEMBERED // 4]
            if self.used + len(part) > REMEMBERED or len(self.row_of) > 2 * REMEMBERED:
                self.forget()
            rows = list(map(self.row_of.get, part))
            if None in rows:
                self.learn(list({token for token, row in zip(part, rows) if row is None}))
                rows = list(map(self.row_of.get, part))
            total += self.rows[rows].sum(0)
            lettered = lettered or any(rows)
        if not lettered or not len(total):
            return UNKNOWN, 0.0
        if total.max() == total.min() and len(total) > 1:  # no evidence for any language
            return self.model.languages[int(self.model.priors.argmax())], 1 / len(total)
        total += self.model.priors
        chances = np.exp(total - total.max())
        return self.model.languages[int(total.argmax())], float(chances.max() / chances.sum())


def predicted_language(model: LanguageModel, docs: DataFrame) -> Column:
    """A function of a text column of ``docs``: (lang, score) as a struct, computed in Arrow batches."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        scorer = keep_in_worker(model.key, lambda: LanguageScorer(model))
        for texts in batches:
            found = [scorer.predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"]
            )

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, lang_pred and score (0 to 1).

    Null texts and texts without letters get ``und`` and 0, and so does every text if the model has
    learned from nothing. A text in letters the model has never met gets the most common language and
    1 / number of languages. Equal scores go to the language first in order. Other columns are not read.
    """
    found = docs.select(F.col(id_col), predicted_language(model, docs)(F.col(text_col)).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))

"""Judging the predictors: splits, folds, metrics, leaderboards and searches.

Every predictor is refitted on the training part only -- statistics,
baselines and models alike -- so no held-out rating leaks into a feature.
"""

from __future__ import annotations

import datetime as dt
import statistics
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions.keywords import keyword_genre
from shelfspark.operators import splits
from shelfspark.operators.classify import fit_category_model
from shelfspark.operators.factors import fit_read_factors, read_scores
from shelfspark.operators.metrics import binary_balanced_accuracy, classification_summary, regression_metrics
from shelfspark.operators.ranking import popular_items
from shelfspark.operators.regression import fit_rating_model, training_data
from shelfspark.operators.sampling import sample_unread
from shelfspark.operators.stats import bias_baseline, global_mean, user_mean_baseline
from shelfspark.plans.category import genres_of, records_of, train_of
from shelfspark.session import checkpoint, lasting_path
from shelfspark.sources.ratings import training_ratings
from shelfspark.sources.tables import read_table

SEED = 42


def time_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_split(training_ratings(spark, data_dir)).select("user_id", "item_id", "rating", "ts", "split")


def random_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.random_folds(training_ratings(spark, data_dir))


def labelled_train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_of(records_of(spark, data_dir)).where(F.col("category").isNotNull())


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = genres_of(spark, data_dir).where(F.col("category").isNotNull()).select("line_no", "category")
    return splits.stratified_folds(rows, "category", "line_no").select("line_no", "category", "fold")


def _split_parts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = splits.DEFAULT_CUTOFF):
    split = splits.time_split(training_ratings(spark, data_dir), cutoff)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    return train, test


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-mean baseline on the ratings after the time cut-off."""
    train, test = _split_parts(spark, data_dir)
    scored = user_mean_baseline(test.select("user_id", "item_id", "rating"), train)
    return regression_metrics(scored, "rating", "prediction")


def _baseline_predictions(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    rows = test.select("user_id", "item_id", "rating")
    return {
        "global_mean": rows.withColumn("prediction", global_mean(train)),
        "user_mean": user_mean_baseline(rows, train),
        "bias": bias_baseline(rows, train).withColumnRenamed("baseline", "prediction"),
    }


def _metric_rows(predictions: dict[str, DataFrame]) -> DataFrame:
    parts = [
        regression_metrics(df, "rating", "prediction").withColumn("predictor", F.lit(name))
        for name, df in predictions.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("predictor", "n", "mse", "rmse", "mae")


def compare_predictors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the baselines on the time-split test rows; gain = global-mean mse - mse."""
    train, test = _split_parts(spark, data_dir)
    board = _metric_rows(_baseline_predictions(train, test))
    reference = board.where(F.col("predictor") == "global_mean").select("mse").scalar()
    return board.select("predictor", "n", "mse", "mae", (reference - F.col("mse")).alias("gain"))


def evaluate_rating_time_split_job(spark: SparkSession, data_dir: str, **fit_kwargs) -> DataFrame:
    train, test = _split_parts(spark, data_dir)
    model = fit_rating_model(train.select("user_id", "item_id", "rating"), **fit_kwargs)
    preds = _baseline_predictions(train, test)
    learned = model.predict(test.select("user_id", "item_id", "rating"))
    return _metric_rows({"model": learned, "user_mean": preds["user_mean"], "bias": preds["bias"]})


def cross_validate_rating_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED, **fit_kwargs) -> DataFrame:
    """Per fold: held-out rows, learned model mse and reader-mean baseline mse."""
    rows = checkpoint(splits.with_random_fold(training_ratings(spark, data_dir), k, seed))

    def run(fold):
        train = checkpoint(rows.where(F.col("fold") != fold).select("user_id", "item_id", "rating"))
        held = rows.where(F.col("fold") == fold).select("user_id", "item_id", "rating")
        model = fit_rating_model(train, **fit_kwargs)
        learned = regression_metrics(model.predict(held), "rating", "prediction").first()
        base = regression_metrics(user_mean_baseline(held, train), "rating", "prediction").first()
        return (fold, int(learned["n"]), float(learned["mse"]), float(base["mse"]))

    # Folds are independent fits; run them concurrently to fill idle cores.
    with ThreadPoolExecutor(max_workers=min(k, 5)) as pool:
        results = list(pool.map(run, range(k)))
    schema = "fold int, n bigint, model_mse double, baseline_mse double"
    return spark.createDataFrame(results, schema)


GRID = [(t, d, lr) for t in (50, 100) for d in (4, 6) for lr in (0.05, 0.1)]

EXPERIMENTS_SCHEMA = T.StructType(
    [
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("mean_mse", T.DoubleType()),
        T.StructField("std_mse", T.DoubleType()),
        T.StructField("best", T.BooleanType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("seed", T.IntegerType()),
    ]
)


def grid_search(
    spark: SparkSession,
    ratings: DataFrame,
    experiments_path: str,
    grid=GRID,
    k: int = 5,
    seed: int = SEED,
    parallelism: int = 16,
) -> DataFrame:
    """Cross-validated mse of every (trees, depth, rate) setting, appended to an experiments table.

    Settings that differ only in the number of trees share one fit with the
    largest count: its first n trees are the n-tree model (see
    ``RatingModel.prefix_predictions``). Fits of all folds run concurrently,
    as CrossValidator's ``parallelism`` does, since each is a long chain of
    small jobs that leaves most cores idle.
    """
    rows = checkpoint(splits.with_random_fold(ratings, k, seed))
    folds = []
    for fold in range(k):
        train = checkpoint(rows.where(F.col("fold") != fold).select("user_id", "item_id", "rating"))
        held = checkpoint(rows.where(F.col("fold") == fold).select("user_id", "item_id", "rating"))
        folds.append((train, held, training_data(train)))
    tree_counts: dict[tuple[int, float], list[int]] = {}
    for trees, depth, rate in grid:
        tree_counts.setdefault((depth, rate), []).append(trees)
    fits = [(fold, depth, rate) for fold in range(k) for depth, rate in tree_counts]

    def score(fit):
        fold, depth, rate = fit
        train, held, data = folds[fold]
        sizes = sorted(set(tree_counts[(depth, rate)]))
        model = fit_rating_model(
            train, num_trees=sizes[-1], max_depth=depth, learning_rate=rate, seed=seed, data=data
        )
        err = {n: F.col(f"prediction_{n}") - F.col("rating") for n in sizes}
        mse = model.prefix_predictions(held, sizes).agg(*[F.avg(e * e).alias(str(n)) for n, e in err.items()]).first()
        return {(n, depth, rate): float(mse[str(n)]) for n in sizes}

    per_setting: dict[tuple[int, int, float], list[float]] = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for result in pool.map(score, fits):
            for setting, mse in result.items():
                per_setting.setdefault(setting, []).append(mse)
    summary = [
        (t, d, lr, statistics.fmean(per_setting[(t, d, lr)]), statistics.stdev(per_setting[(t, d, lr)]) if k > 1 else 0.0)
        for t, d, lr in grid
    ]
    best = min(summary, key=lambda r: (r[3], r[0], r[1], r[2]))
    run_at = dt.datetime.fromtimestamp(time.time(), tz=dt.timezone.utc)
    table = [(t, d, lr, m, s, (t, d, lr) == best[:3], run_at, seed) for t, d, lr, m, s in summary]
    result = spark.createDataFrame(table, EXPERIMENTS_SCHEMA)
    result.write.mode("append").parquet(experiments_path)
    return result.select("num_trees", "max_depth", "learning_rate", "mean_mse", "std_mse", "best")


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over the ratings log; the experiments table lasts and grows with each run."""
    return grid_search(spark, training_ratings(spark, data_dir), lasting_path(spark, "experiments"))


def read_labels_after(train: DataFrame, test: DataFrame, seed: int = SEED, only_new: bool = True) -> DataFrame:
    """Later reads as positives, plus as many never-read books per reader.

    With ``only_new``, later reads of a book that the reader had read before are left out.
    """
    before = train.select("user_id", "item_id").distinct()
    after = test.select("user_id", "item_id").distinct()
    positives = checkpoint(after.join(before, ["user_id", "item_id"], "left_anti") if only_new else after)
    ever = before.unionByName(after).distinct()
    need = positives.groupBy("user_id").agg(F.count(F.lit(1)).alias("need"))
    books = ever.select("item_id")
    negatives = sample_unread(ever, need, books, seed=seed)
    return positives.withColumn("label", F.lit(1)).unionByName(negatives.withColumn("label", F.lit(0)))


def evaluate_read_time_split_job(spark: SparkSession, data_dir: str, **fit_kwargs) -> DataFrame:
    """Balanced accuracy of the factor model and the popularity baseline on later reads."""
    train, test = _split_parts(spark, data_dir)
    labelled = checkpoint(read_labels_after(train, test).withColumn("pair_no", F.monotonically_increasing_id()))
    factors = fit_read_factors(train, **fit_kwargs)
    model = read_scores(labelled.select("pair_no", "user_id", "item_id"), train, factors)
    model = model.join(labelled.select("pair_no", "label"), "pair_no").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
    popular = popular_items(train).select("item_id", F.lit(1).alias("_hit"))
    base = labelled.join(popular, "item_id", "left").withColumn(
        "prediction", F.coalesce(F.col("_hit"), F.lit(0))
    )
    a = binary_balanced_accuracy(model, "label", "prediction").withColumn("predictor", F.lit("model"))
    b = binary_balanced_accuracy(base, "label", "prediction").withColumn("predictor", F.lit("popular"))
    return a.unionByName(b).select("predictor", "n_pos", "n_neg", "balanced_accuracy")


def ablate_model_parts_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """What latent factors add to read predictions and biases to rating predictions, judged on later ratings.

    Both settings of a task judge the same rows; everything is fitted on ratings before the cut-off.
    """
    train, test = _split_parts(spark, data_dir)
    labelled = checkpoint(read_labels_after(train, test, seed).withColumn("pair_no", F.monotonically_increasing_id()))
    rows, held = (df.select("user_id", "item_id", "rating") for df in (train, test))

    def judge_read(setting):
        factors = fit_read_factors(train, seed=seed) if setting == "full" else None
        scored = read_scores(labelled, train, factors).withColumn("prediction", (F.col("score") > 0.5).cast("int"))
        found = binary_balanced_accuracy(scored, "label", "prediction").first()
        return ("read", setting, "balanced_accuracy", int(found["n_pos"] + found["n_neg"]), float(found["balanced_accuracy"]))

    def judge_rating(setting):
        model = fit_rating_model(rows, seed=seed, use_bias=setting == "full")
        found = regression_metrics(model.predict(held), "rating", "prediction").first()
        return ("rating", setting, "mse", int(found["n"]), float(found["mse"]))

    # Each fit is a long chain of small jobs, so they run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        runs = [pool.submit(judge_rating, s) for s in ("full", "no_bias")] + [pool.submit(judge_read, s) for s in ("full", "no_factors")]
        results = [run.result() for run in runs]
    return spark.createDataFrame(results, "task string, setting string, metric string, n bigint, value double")


def evaluate_category_holdout_job(spark: SparkSession, data_dir: str, **fit_kwargs) -> DataFrame:
    """Fold 0 of the stratified folds held out; model and keyword rules scored on it."""
    rows = labelled_train_records(spark, data_dir)
    folds = splits.stratified_folds(rows.select("line_no", "category"), "category", "line_no").select("line_no", "fold")
    folded = rows.join(checkpoint(folds), "line_no")
    train = folded.where(F.col("fold") != 0).drop("fold")
    held = folded.where(F.col("fold") == 0).drop("fold")
    codes = read_table(spark, data_dir, "genre_codes")
    model = fit_category_model(train, codes, **fit_kwargs)
    truth = F.broadcast(codes.select(F.col("genre").alias("category"), F.col("genre_id").alias("truth")))
    learned = model.predict(held).join(truth, "category").select("truth", F.col("genre_id").alias("predicted"))
    keywords = held.join(truth, "category").select("truth", keyword_genre(F.col("review_text")).alias("predicted"))
    a = classification_summary(learned, "truth", "predicted").withColumn("predictor", F.lit("model"))
    b = classification_summary(keywords, "truth", "predicted").withColumn("predictor", F.lit("keywords"))
    return a.unionByName(b).select("predictor", "n", "accuracy", "balanced_accuracy")


REGRESSION_METRICS_SQL = """
WITH t AS (SELECT userID AS user_id, bookID AS item_id, rating, rated_at AS ts FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5 AND rated_at IS NOT NULL),
tr AS (SELECT * FROM t WHERE ts < TIMESTAMPTZ '2017-01-01 00:00:00+00'),
te AS (SELECT * FROM t WHERE ts >= TIMESTAMPTZ '2017-01-01 00:00:00+00'),
u AS (SELECT user_id, AVG(rating) AS m FROM tr GROUP BY user_id),
s AS (SELECT te.rating - COALESCE(u.m, (SELECT AVG(rating) FROM tr)) AS e FROM te LEFT JOIN u USING (user_id))
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(e * e) AS mse, SQRT(AVG(e * e)) AS rmse, AVG(ABS(e)) AS mae FROM s
"""

COMPARE_PREDICTORS_SQL = """
WITH t AS (SELECT userID AS user_id, bookID AS item_id, rating, rated_at AS ts FROM book_ratings
           WHERE userID IS NOT NULL AND bookID IS NOT NULL AND rating BETWEEN 0 AND 5 AND rated_at IS NOT NULL),
tr AS (SELECT * FROM t WHERE ts < TIMESTAMPTZ '2017-01-01 00:00:00+00'),
te AS (SELECT * FROM t WHERE ts >= TIMESTAMPTZ '2017-01-01 00:00:00+00'),
g AS (SELECT AVG(rating) AS mu FROM tr),
u AS (SELECT user_id, AVG(rating) AS m FROM tr GROUP BY user_id),
i AS (SELECT item_id, AVG(rating) AS m FROM tr GROUP BY item_id),
p AS (SELECT te.rating, g.mu AS pg, COALESCE(u.m, g.mu) AS pu,
             g.mu + COALESCE(u.m - g.mu, 0) + COALESCE(i.m - g.mu, 0) AS pb
      FROM te CROSS JOIN g LEFT JOIN u USING (user_id) LEFT JOIN i USING (item_id)),
m AS (SELECT 'global_mean' AS predictor, COUNT(*) AS n, AVG((pg - rating) ^ 2) AS mse, AVG(ABS(pg - rating)) AS mae FROM p
      UNION ALL SELECT 'user_mean', COUNT(*), AVG((pu - rating) ^ 2), AVG(ABS(pu - rating)) FROM p
      UNION ALL SELECT 'bias', COUNT(*), AVG((pb - rating) ^ 2), AVG(ABS(pb - rating)) FROM p)
SELECT predictor, CAST(n AS BIGINT) AS n, mse, mae,
       (SELECT mse FROM m WHERE predictor = 'global_mean') - mse AS gain
FROM m
"""

"""Book-rating jobs: cleaning, statistics, features, models and their checks."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import ratings as R
from samovar.operators import recommend as M
from samovar.operators import similar
from samovar.operators.tuning import successive_halving
from samovar.sources.files import fresh_folder, materialize
from samovar.sources.tables import read_table, with_row_order

log = logging.getLogger(__name__)

FACTORIZATION_MAE_LIMIT = 1.3
REGRESSION_MAE_LIMIT = 1.5


# ---- preparation ------------------------------------------------------------

def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings per (user, normalised isbn): mean rating and row count."""
    return R.clean_ratings(read_table(spark, data_dir, "book_ratings"))


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per normalised isbn with trimmed text and valid years."""
    return R.clean_books(with_row_order(read_table(spark, data_dir, "book_catalog")))


def rating_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows per cleaning outcome; they add up to the raw table."""
    return R.cleaning_audit(read_table(spark, data_dir, "book_ratings"))


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles as lower-cased word tokens without punctuation or English stop words."""
    stops = R.english_stop_words(read_table(spark, data_dir, "word_lists"))
    return R.normalize_titles(clean_books(spark, data_dir), stops)


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean rating and number of raters per book."""
    return R.book_stats(clean_ratings(spark, data_dir))


def ratings_as_book_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean rating replaced by its book's mean."""
    clean = clean_ratings(spark, data_dir)
    return R.ratings_as_means(clean, R.book_stats(clean))


def books_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue books that have ratings, with rating count and mean (the target)."""
    return R.books_with_targets(clean_books(spark, data_dir), book_rating_stats(spark, data_dir))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for author and publisher values, most frequent first."""
    return R.category_indexes(clean_books(spark, data_dir))


def rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean rating's side, train or test, by a seeded hash of its key."""
    return R.rating_split(clean_ratings(spark, data_dir))


def title_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse L2-normalised TF-IDF weights of titles over the top 1000 terms."""
    targets = books_with_targets(spark, data_dir).select("isbn")
    titles = normalize_titles(spark, data_dir).join(targets, "isbn", "left_semi")
    return R.title_tfidf(titles)


def standardized_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year (imputed) and rating count of each book as population z-scores."""
    return R.standardized(books_with_targets(spark, data_dir))


def regression_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows as the regression model reads them, written as a table with target y."""
    targets = books_with_targets(spark, data_dir)
    table = R.feature_table(
        targets, title_tfidf(spark, data_dir), category_indexes(spark, data_dir), R.standardized(targets)
    )
    out = fresh_folder(spark, "regression_feature_table")
    table.write.parquet(out)
    return spark.read.parquet(out)


# ---- models -----------------------------------------------------------------

def _factorization_split(spark: SparkSession, data_dir: str, clean: DataFrame | None = None):
    side = R.split_side("user_id", "isbn").alias("_side")
    clean = materialize((clean or clean_ratings(spark, data_dir)).select("user_id", "isbn", "rating", side))
    return clean.where("_side = 'train'").drop("_side"), clean.where("_side = 'test'").drop("_side")


def _regression_split(spark: SparkSession, data_dir: str, clean: DataFrame | None = None):
    stats = R.book_stats(clean or clean_ratings(spark, data_dir))
    targets = R.books_with_targets(clean_books(spark, data_dir), stats)
    books = materialize(targets.withColumn("_side", R.split_side("isbn")))
    return books.where("_side = 'train'").drop("_side"), books.where("_side = 'test'").drop("_side")


def _training_vocabulary(spark: SparkSession, data_dir: str, train: DataFrame) -> DataFrame:
    """Title terms and weights of the training books only."""
    return R.title_vocabulary(normalize_titles(spark, data_dir).join(train.select("isbn"), "isbn", "left_semi"))


def _report_error(folder: str, name: str, scored: DataFrame, label: str) -> None:
    """Save the mean absolute error beside the predictions and log it."""
    error = M.mean_absolute_error(scored, label)
    error.write.parquet(f"{folder}/errors")
    log.info("%s: %s", name, scored.sparkSession.read.parquet(f"{folder}/errors").first())


def train_factorization(spark: SparkSession, data_dir: str):
    """Fit the factorisation model on training ratings; returns model, train, test."""
    train, test = _factorization_split(spark, data_dir)
    return M.fit_factorization(train), train, test


def train_regression(spark: SparkSession, data_dir: str):
    """Fit the regression pipeline on training books; returns model, train, test."""
    train, test = _regression_split(spark, data_dir)
    model = M.regression_pipeline(_training_vocabulary(spark, data_dir, train)).fit(train)
    return model, train, test


def rating_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the saved biased factorisation model."""
    model, train, test = train_factorization(spark, data_dir)
    folder = fresh_folder(spark, "rating_factorization")
    model.save(folder + "/model")
    loaded = M.FactorizationModel.load(spark, folder + "/model")
    scored = loaded.predict(test).select("user_id", "isbn", F.col("rating").cast("double"), "prediction")
    scored.write.parquet(folder + "/predictions")
    result = spark.read.parquet(folder + "/predictions")
    _report_error(folder, "rating_factorization", result, "rating")
    return result


def book_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the saved regression pipeline, which scores raw book rows."""
    model, train, test = train_regression(spark, data_dir)
    folder = fresh_folder(spark, "book_rating_regression")
    model.write().save(folder + "/model")
    loaded = M.load_regression(spark, folder + "/model")
    M.predictions_only(loaded, test).write.parquet(folder + "/predictions")
    result = spark.read.parquet(folder + "/predictions")
    _report_error(folder, "book_rating_regression", result, "y")
    return result


REPORT_SCHEMA = "model string, n_rows long, mae double, constant_mae double, limit double, passed boolean"


def held_out_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score saved models on held-out rows read back from files; compare with the limits."""
    folder = fresh_folder(spark, "held_out_error_report")
    rows = []

    model, train, test = train_factorization(spark, data_dir)
    model.save(folder + "/factorization")
    test.select("user_id", "isbn", "rating").write.option("header", False).csv(folder + "/factorization_test")
    held = spark.read.schema("user_id long, isbn string, rating double").csv(folder + "/factorization_test")
    scored = M.FactorizationModel.load(spark, folder + "/factorization").predict(held)
    err = M.mean_absolute_error(scored, "rating").first()
    const = M.constant_error(train, held, "rating")
    rows.append(("factorization", err["n"], err["mae"], const, FACTORIZATION_MAE_LIMIT))

    reg, rtrain, rtest = train_regression(spark, data_dir)
    reg.write().save(folder + "/regression")
    rtest.write.parquet(folder + "/regression_test")
    rheld = spark.read.parquet(folder + "/regression_test")
    rscored = M.load_regression(spark, folder + "/regression").transform(rheld)
    rerr = M.mean_absolute_error(rscored, "y").first()
    rconst = M.constant_error(rtrain, rheld, "y")
    rows.append(("regression", rerr["n"], rerr["mae"], rconst, REGRESSION_MAE_LIMIT))

    out = [(m, int(n), float(e), float(c), lim, bool(e <= lim and e < c)) for m, n, e, c, lim in rows]
    return spark.createDataFrame(out, REPORT_SCHEMA)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload both models in a new session and compare their held-out scores with the originals."""
    folder = fresh_folder(spark, "saved_model_scoring")
    fresh = spark.newSession()
    rows = []

    model, _, test = train_factorization(spark, data_dir)
    before = model.predict(test).select("user_id", "isbn", F.col("prediction").alias("p0"))
    before.write.parquet(folder + "/factorization_before")
    model.save(folder + "/factorization")
    again = M.FactorizationModel.load(fresh, folder + "/factorization")
    after = again.predict(fresh.read.parquet(folder + "/factorization_before").select("user_id", "isbn"))
    diff = fresh.read.parquet(folder + "/factorization_before").join(after, ["user_id", "isbn"]).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("p0") - F.col("prediction"))).alias("d")
    ).first()
    rows.append(("factorization", diff["n"], diff["d"]))

    reg, _, rtest = train_regression(spark, data_dir)
    reg.transform(rtest).select("isbn", "title", "author", "publisher", "year", "n_ratings", "y",
                                F.col("prediction").alias("p0")).write.parquet(folder + "/regression_before")
    reg.write().save(folder + "/regression")
    loaded = M.load_regression(fresh, folder + "/regression")
    rb = fresh.read.parquet(folder + "/regression_before")
    rd = loaded.transform(rb).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("p0") - F.col("prediction"))).alias("d")
    ).first()
    rows.append(("regression", rd["n"], rd["d"]))
    return spark.createDataFrame(
        [(m, int(n), d) for m, n, d in rows], "model string, n_rows long, max_abs_difference double"
    )


def personal_book_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unrated catalogue books per user by the factorisation model's score."""
    model, _, _ = train_factorization(spark, data_dir)
    raw = read_table(spark, data_dir, "book_ratings")
    rated = raw.select("user_id", R.normalize_isbn("isbn").alias("isbn")).where(F.col("isbn").isNotNull())
    users = clean_ratings(spark, data_dir).select("user_id")
    return M.top_unrated(model, users, clean_books(spark, data_dir), rated, 10)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten books most similar to each rated book by how the same readers rated both."""
    return similar.similar_books(clean_ratings(spark, data_dir))


FACTORIZATION_SETTINGS = [{"rank": rank, "reg": reg} for rank in (4, 8) for reg in (0.05, 0.2)]
REGRESSION_SETTINGS = [{"reg": reg} for reg in (0.01, 0.1, 1.0)]


def tune_factorization(train: DataFrame) -> list:
    """Fits of successive halving for the factorisation model, on a split of the training ratings."""
    inner = R.split_side("user_id", "isbn", seed=R.SPLIT_SEED + 1)
    held_out = train.where(inner == "test")

    def error(setting: dict, rows: DataFrame) -> float:
        scored = M.fit_factorization(rows, **setting).predict(held_out)
        return M.mean_absolute_error(scored, "rating").first()["mae"]

    return successive_halving(FACTORIZATION_SETTINGS, train.where(inner == "train"), ["user_id"], error)


def tune_regression(train: DataFrame, vocabulary: DataFrame) -> list:
    """Fits of successive halving for the regression model, on a split of the training books."""
    inner = R.split_side("isbn", seed=R.SPLIT_SEED + 1)
    held_out = train.where(inner == "test")

    @cache
    def features(rows: DataFrame) -> list[DataFrame]:
        """Features of ``rows`` and of the held-out books; all settings of a round share them."""
        steps = Pipeline(stages=M.regression_pipeline(vocabulary).getStages()[:-1]).fit(rows)
        return [materialize(steps.transform(books).select("features", "y")) for books in (rows, held_out)]

    def error(setting: dict, rows: DataFrame) -> float:
        fitted_on, scored_on = features(rows)
        linear = M.regression_pipeline(vocabulary, **setting).getStages()[-1]
        return M.mean_absolute_error(linear.fit(fitted_on).transform(scored_on), "y").first()["mae"]

    return successive_halving(REGRESSION_SETTINGS, train.where(inner == "train"), ["isbn"], error)


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of each setting tried by successive halving; both models are saved with the chosen ones.

    Only training rows take part in the choice.  The saved models are fitted on
    all of them, and their error on the held-out rows stands beside the choice.
    """
    folder = fresh_folder(spark, "hyperparameter_search")
    clean = materialize(clean_ratings(spark, data_dir))
    ratings, held_ratings = _factorization_split(spark, data_dir, clean)
    books, held_books = _regression_split(spark, data_dir, clean)
    vocabulary = materialize(_training_vocabulary(spark, data_dir, books))
    tried = {"factorization": tune_factorization(ratings), "regression": tune_regression(books, vocabulary)}
    best = {name: [t for t in fits if t[0] == fits[-1][0]][0] for name, fits in tried.items()}

    M.fit_factorization(ratings, **best["factorization"][2]).save(f"{folder}/factorization")
    M.regression_pipeline(vocabulary, **best["regression"][2]).fit(books).write().save(f"{folder}/regression")
    scored = {
        "factorization": (M.FactorizationModel.load(spark, f"{folder}/factorization").predict(held_ratings), "rating"),
        "regression": (M.load_regression(spark, f"{folder}/regression").transform(held_books), "y"),
    }
    held_out = {name: M.mean_absolute_error(*s).first()["mae"] for name, s in scored.items()}
    rows = [
        (name, ",".join(f"{k}={v}" for k, v in fit[2].items()), fit[0], fit[1], fit[3], fit is best[name],
         held_out[name] if fit is best[name] else None, f"{folder}/{name}" if fit is best[name] else None)
        for name, fits in tried.items() for fit in fits]
    return spark.createDataFrame(
        rows, "model string, params string, round int, share double, validation_mae double, chosen boolean, "
              "held_out_mae double, saved_as string")

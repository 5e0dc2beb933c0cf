"""Model gates: error limits, a win over the constant predictor, exact reloads."""

from pyspark.ml.feature import Imputer
from pyspark.sql import functions as F

from samovar.operators import recommend as M
from samovar.operators.tuning import successive_halving
from samovar.plans import books


def test_error_report_passes_both_gates(spark, data_dir):
    report = {r.model: r for r in books.held_out_error_report(spark, data_dir).collect()}
    assert set(report) == {"factorization", "regression"}
    assert report["factorization"].limit == 1.3 and report["regression"].limit == 1.5
    for r in report.values():
        assert r.passed, r
        assert r.mae <= r.limit and r.mae < r.constant_mae


def test_factorization_scores_every_held_out_row(spark, data_dir):
    preds = books.rating_factorization(spark, data_dir)
    _, test = books._factorization_split(spark, data_dir)
    assert preds.count() == test.count()
    assert preds.where("prediction is null or isnan(prediction) or prediction < 1 or prediction > 10").count() == 0


def test_saved_models_score_identically(spark, data_dir):
    rows = {r.model: r for r in books.saved_model_scoring(spark, data_dir).collect()}
    assert rows["factorization"].max_abs_difference == 0.0
    assert rows["regression"].max_abs_difference == 0.0
    assert rows["regression"].n_rows == books._regression_split(spark, data_dir)[1].count()


def test_recommendations_are_unrated_distinct_and_ordered(spark, data_dir):
    recs = books.personal_book_recommendations(spark, data_dir).collect()
    raw = spark.read.parquet(f"{data_dir}/book_ratings.parquet")
    from samovar.operators.ratings import normalize_isbn

    rated = {(r.user_id, r.isbn) for r in raw.select("user_id", normalize_isbn("isbn").alias("isbn")).collect()}
    catalogue = {r.isbn for r in books.clean_books(spark, data_dir).collect()}
    users = {r.user_id for r in books.clean_ratings(spark, data_dir).select("user_id").distinct().collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == users
    for uid, rows in by_user.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len({r.isbn for r in rows}) == len(rows)
        assert all((uid, r.isbn) not in rated and r.isbn in catalogue for r in rows)
        candidates = len(catalogue - {i for u, i in rated if u == uid})
        assert len(rows) == min(10, candidates)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_hyperparameter_search_chooses_one_per_model(spark, data_dir):
    got = books.hyperparameter_search(spark, data_dir)
    chosen = got.where("chosen").groupBy("model").count().collect()
    assert {r.model for r in chosen} == {"factorization", "regression"}
    assert got.where(F.col("validation_mae").isNull()).count() == 0
    limits = {"factorization": books.FACTORIZATION_MAE_LIMIT, "regression": books.REGRESSION_MAE_LIMIT}
    for r in got.where("chosen").collect():
        assert r.share == 1.0 and r.held_out_mae <= limits[r.model]
        last = got.where((F.col("model") == r.model) & (F.col("round") == r["round"]))
        assert r.validation_mae == last.agg(F.min("validation_mae")).first()[0]
    saved = got.where("chosen and model = 'factorization'").first()
    rank = int(saved.params.split(",")[0].removeprefix("rank="))
    assert M.FactorizationModel.load(spark, saved.saved_as).als.rank == rank


def test_successive_halving_reads_more_rows_for_fewer_settings(spark):
    rows = spark.range(4_000).select((F.col("id") % 1_000).alias("key"), "id")
    seen = {}

    def error(setting, part):
        keys = {r["key"] for r in part.select("key").distinct().collect()}
        assert part.count() == 4 * len(keys)  # whole keys
        seen.setdefault(len(keys), set()).add(setting["x"])
        return float("nan") if setting["x"] == 3 else abs(setting["x"] - 5.2)

    tried = successive_halving([{"x": x} for x in range(7)], rows, ["key"], error)
    assert [len(seen[n]) for n in sorted(seen)] == [7, 4, 2]
    assert max(seen) == 1_000 and abs(min(seen) - 250) < 60
    assert [(t[0], t[1], t[2]["x"]) for t in tried[-2:]] == [(3, 1.0, 5), (3, 1.0, 6)]
    assert tried[6][2] == {"x": 3}  # no number: last of its round
    assert [t[:3] for t in successive_halving([{"x": 1}], rows, ["key"], error)] == [(1, 1.0, {"x": 1})]


def test_blocked_catalogue_gives_the_same_recommendations(spark, data_dir):
    from samovar.operators.ratings import normalize_isbn

    model, _, _ = books.train_factorization(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/book_ratings.parquet")
    rated = raw.select("user_id", normalize_isbn("isbn").alias("isbn")).where("isbn is not null")
    users = books.clean_ratings(spark, data_dir).select("user_id")
    catalogue = books.clean_books(spark, data_dir)
    one = M.top_unrated(model, users, catalogue, rated, 10)
    many = M.top_unrated(model, users, catalogue, rated, 10, books_per_block=64)
    cols = ["user_id", "rank", "isbn"]
    assert sorted(map(tuple, one.select(*cols).collect())) == sorted(map(tuple, many.select(*cols).collect()))


def test_users_meet_only_blocks_with_a_book_that_could_reach_their_best(spark):
    """A high bias and long factors count only if one book has both."""
    catalogue = spark.createDataFrame(
        [(0, 3.0, 3.0), (1, 2.0, 0.0), (1, 0.0, 2.0), (2, 2.0, 2.0)], "block long, b double, length double")
    people = spark.createDataFrame(
        [(1, 0.0, [1.0, 0.0], 8.0), (2, 0.0, [0.0, 1.0], 6.9), (3, 0.0, [0.0, 0.0], None), (4, 0.0, [2.0, 0.0], 9.5)],
        "user_id long, bu double, p array<double>, least double")
    got = sorted(map(tuple, M._open_blocks(people, catalogue, 5.0).select("user_id", "block").collect()))
    assert got == [(1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (4, 2)]


def test_settings_of_a_round_share_their_features(spark, monkeypatch):
    fits = []
    fit = Imputer._fit
    monkeypatch.setattr(Imputer, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    train = spark.range(80).selectExpr(
        "concat('b', id) isbn", "concat('word', id % 3) title", "concat('a', id % 4) author", "'p' publisher",
        "cast(1990 + id % 9 as int) year", "id % 7 n_ratings", "cast(1 + id % 10 as double) y")
    vocabulary = spark.createDataFrame([(0, "word0", 1.0), (1, "word1", 1.0)], "term_index int, term string, idf double")
    tried = books.tune_regression(train, vocabulary)
    assert [t[0] for t in tried] == [1, 1, 1, 2, 2]
    assert len(fits) == 2

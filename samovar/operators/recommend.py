"""Rating models: biased matrix factorisation and a linear model of book means.

Factorisation predicts ``mean + user bias + book bias + p_user . q_book``.  The
biases are damped grouped means; Spark's ALS fits the factors to the residual
ratings over integer ids from id tables.  Unknown users or books contribute
zero for their terms, and predictions are clipped to the rating scale.

The regression model is one ``PipelineModel``: its feature steps (title
TF-IDF, category indicators, imputed and standardised numbers) are fitted on
training rows and saved with the linear model, so it scores raw book rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel, ElementwiseProduct, FeatureHasher, Imputer, Normalizer, RegexTokenizer, SQLTransformer,
    StandardScaler, VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.functions.text import WORD
from samovar.operators.ratings import MAX_RATING, MIN_RATING, global_index
from samovar.sources.files import materialize

# Books that a task scores together, users that a task scores against them, and users in one matrix product.
BOOKS_PER_BLOCK = 10_000
USERS_PER_TASK = 20_000
USERS_AT_ONCE = 256
# Lengths of user factors for which it is worked out how high the books of a block can score.
LENGTH_STEPS = 32
# Indicators that authors and publishers are hashed to.
CATEGORY_WIDTH = 1 << 14


def clip(c: Column, lo: float = MIN_RATING, hi: float = MAX_RATING) -> Column:
    """Clip to the rating scale."""
    return F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi)))


def mean_absolute_error(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Mean absolute error and row count of scored rows."""
    return scored.agg(F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"), F.count(F.lit(1)).alias("n"))


def _unseen(key: str) -> Column:
    """A negative id, which has no factors; unseen keys get many, so they don't meet in one task."""
    return (-1 - F.pmod(F.xxhash64(key), F.lit(1 << 30))).cast("int")


class FactorizationModel:
    """Fitted biases, id tables and ALS factors."""

    def __init__(self, mean: float, users: DataFrame, items: DataFrame, als: ALSModel):
        self.mean, self.users, self.items, self.als = mean, users, items, als

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Adds ``prediction`` to rows with ``user_id`` and ``isbn``; every row is scored."""
        scored = (
            pairs.join(self.users, "user_id", "left").join(self.items, "isbn", "left")
            .withColumn("uid", F.coalesce("uid", _unseen("user_id")))
            .withColumn("iid", F.coalesce("iid", _unseen("isbn")))
        )
        scored = self.als.transform(scored).withColumnRenamed("prediction", "_pq")
        pred = (
            F.lit(self.mean) + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_item", F.lit(0.0))
            + F.coalesce(F.nanvl(F.col("_pq"), F.lit(0.0)), F.lit(0.0))
        )
        return scored.withColumn("prediction", clip(pred)).drop("uid", "iid", "b_user", "b_item", "_pq")

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        spark.createDataFrame([(float(self.mean),)], "mean double").write.parquet(f"{path}/mean")
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")
        self.als.write().save(f"{path}/als")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FactorizationModel:
        mean = spark.read.parquet(f"{path}/mean").first()[0]
        return FactorizationModel(
            mean, spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"),
            ALSModel.read().session(spark).load(f"{path}/als"),
        )


def fit_factorization(train: DataFrame, rank: int = 8, reg: float = 0.1, max_iter: int = 10,
                      user_damping: float = 5.0, item_damping: float = 5.0, seed: int = 7) -> FactorizationModel:
    """Fit biases and residual factors on ``(user_id, isbn, rating)`` training rows."""
    mean = train.agg(F.avg("rating")).first()[0]
    item_bias = train.groupBy("isbn").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(item_damping))).alias("b_item")
    )
    with_item = train.join(item_bias, "isbn")
    user_bias = with_item.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mean) - F.col("b_item")) / (F.count(F.lit(1)) + F.lit(user_damping)))
        .alias("b_user")
    )
    users = global_index(user_bias, [F.col("user_id")], "uid").select("user_id", "uid", "b_user")
    items = global_index(item_bias, [F.col("isbn")], "iid").select("isbn", "iid", "b_item")
    resid = (
        train.join(users, "user_id").join(items, "isbn")
        .select("uid", "iid", (F.col("rating") - F.lit(mean) - F.col("b_user") - F.col("b_item")).alias("r"))
    )
    als = ALS(rank=rank, regParam=reg, maxIter=max_iter, userCol="uid", itemCol="iid", ratingCol="r",
              coldStartStrategy="nan", seed=seed, nonnegative=False, implicitPrefs=False)
    return FactorizationModel(mean, users, items, als.fit(resid))


def _book_blocks(model: FactorizationModel, books: DataFrame, per_block: int) -> DataFrame:
    """Every book's block, bias b, factors q and their length; the books that can score highest come first."""
    factors = model.als.itemFactors.select(F.col("id").alias("iid"), "features")
    none = F.array_repeat(F.lit(0.0), model.als.rank)
    rows = books.select("isbn").join(model.items, "isbn", "left").join(factors, "iid", "left").select(
        "isbn", F.coalesce("b_item", F.lit(0.0)).alias("b"), F.coalesce(F.col("features").cast("array<double>"), none).alias("q"))
    rows = rows.withColumn("length", _length("q"))
    ranked = global_index(rows, [F.desc(F.col("b") + F.col("length")), F.col("isbn")], "place")
    return materialize(ranked.withColumn("block", F.floor(F.col("place") / per_block)).drop("place"))


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _likely(scores: np.ndarray, n: int, wanted: np.ndarray) -> np.ndarray:
    """For each row of unclipped scores, a bound that its ``n`` best clipped ones from ``wanted`` on reach.

    Found from the maxima of groups, which are far fewer than the scores: the
    ``n``-th largest maximum is no higher than the ``n``-th largest score.
    """
    width = scores.shape[1]
    size = max(1, min(16, width // n))
    best = scores[:, :width // size * size].reshape(len(scores), size, -1).max(axis=1)
    least = np.maximum(np.partition(best, -min(n, best.shape[1]), axis=1)[:, -min(n, best.shape[1])], wanted)
    # A little lower, as scores are rounded; all scores under the scale are equal.
    return np.where(least < MIN_RATING + 1e-9, -np.inf, np.minimum(least, MAX_RATING) - 1e-9)


def _best_in_block(mean: float, n: int):
    """Top ``n`` books of one block for a group of users; rated books and scores under a user's ``least`` are passed over."""

    def run(users: pa.Table, books: pa.Table) -> pa.Table:
        books = books.sort_by("isbn")
        isbns, bias = books.column("isbn").combine_chunks(), books.column("b").to_numpy()
        factors = np.column_stack([np.array(books.column("q").to_pylist()).reshape(len(isbns), -1), bias, np.ones(len(isbns))])
        found = []
        for at in range(0, users.num_rows if len(isbns) else 0, USERS_AT_ONCE):
            some = users.slice(at, USERS_AT_ONCE)
            ids, own = some.column("user_id").to_numpy(), mean + some.column("bu").to_numpy()
            scores = np.column_stack([np.array(some.column("p").to_pylist()), np.ones(len(ids)), own]) @ factors.T
            rated = some.column("rated").combine_chunks()
            owner = np.repeat(np.arange(len(rated)), pc.fill_null(pc.list_value_length(rated), 0).to_numpy())
            scores[owner, pc.index_in(rated.flatten(), value_set=isbns).to_numpy()] = -np.inf
            least = pc.fill_null(some.column("least"), MIN_RATING).to_numpy()
            user, book = np.divmod(np.flatnonzero(scores >= _likely(scores, n, least)[:, None]), len(isbns))
            score = scores[user, book]
            user, book, score = (x[score > -np.inf] for x in (user, book, score))
            # Rounded, so that equal books score the same wherever they stand in a product.
            score = np.round(np.clip(score, MIN_RATING, MAX_RATING), 12)
            order = np.lexsort((book, -score, user))
            place = np.arange(len(order)) - np.searchsorted(user, user)  # as users are sorted already
            order = order[(place < n) & (score[order] >= least[user])]
            found.append((ids[user[order]], book[order], score[order]))
        user, book, score = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        return pa.table({"user_id": pa.array(user, pa.int64()), "isbn": isbns.take(pa.array(book, pa.int64())),
                         "score": pa.array(score, pa.float64())})

    return run


def _open_blocks(people: DataFrame, catalogue: DataFrame, mean: float) -> DataFrame:
    """The blocks after the first that hold a book which could reach a user's ``least`` score; one row for each.

    A book scores at most its bias plus the lengths of both factors multiplied.
    The highest such sum in a block is convex in the length of the user's
    factors, so between two lengths it stays under the straight line.
    """
    longest = people.agg(F.max(_length("p"))).first()[0] or 1.0
    step = longest / LENGTH_STEPS
    tops = F.array(*(F.max(F.col("b") + F.lit(step * i) * F.col("length")) for i in range(LENGTH_STEPS + 2)))
    limits = catalogue.where("block > 0").groupBy("block").agg(tops.alias("tops"))
    blocks = limits.agg(F.collect_list(F.struct("block", "tops")).alias("blocks"))  # a row for each block
    steps = people.withColumn("steps", _length("p") / F.lit(step)).withColumn("low", F.floor("steps").cast("int"))
    part = F.col("steps") - F.col("low")
    top = lambda x: x["tops"][F.col("low")] * (1 - part) + x["tops"][F.col("low") + 1] * part
    reached = lambda x: F.col("least").isNull() | (clip(F.lit(mean) + F.col("bu") + top(x) + 1e-9) >= F.col("least"))
    return steps.join(F.broadcast(blocks)).select(
        *people.columns, F.explode(F.transform(F.filter("blocks", reached), lambda x: x["block"])).alias("block"))


def top_unrated(model: FactorizationModel, users: DataFrame, books: DataFrame, rated: DataFrame,
                n: int = 10, books_per_block: int = BOOKS_PER_BLOCK) -> DataFrame:
    """Each user's ``n`` best-scored catalogue books among those not rated, exactly.

    Books are cut into blocks, those first that can score highest.  All users
    are scored against the first block.  The biases and lengths of a block's
    factors bound what any book there can score, so a user meets a further
    block only if that could still reach their ``n``-th score.  Users and blocks
    meet in grouped tasks, which pass on each user's best books only.
    ``rated`` is ``(user_id, isbn)`` for every rated pair.
    """
    mean = float(model.mean)
    catalogue = _book_blocks(model, books, books_per_block)
    factors = model.als.userFactors.select(F.col("id").alias("uid"), F.col("features").cast("array<double>").alias("p"))
    none = F.array_repeat(F.lit(0.0), model.als.rank)
    people = materialize(
        users.select("user_id").distinct().join(model.users, "user_id", "left").join(factors, "uid", "left")
        .select("user_id", F.coalesce("b_user", F.lit(0.0)).alias("bu"), F.coalesce("p", none).alias("p")))
    seen = rated.join(catalogue.select("isbn", "block"), "isbn").groupBy("user_id", "block").agg(
        F.collect_set("isbn").alias("rated"))

    def best_of(pairs: DataFrame) -> DataFrame:
        """Scores of the best books for pairs of a user and a block."""
        chunks = F.broadcast(pairs.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / USERS_PER_TASK).alias("chunks")))
        wanted = pairs.join(seen, ["user_id", "block"], "left").join(chunks, "block").withColumn(
            "chunk", F.pmod(F.xxhash64("user_id"), "chunks"))
        shelves = catalogue.join(chunks, "block").select(
            F.col("block").alias("shelf"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("part"),
            "isbn", "b", "q")
        return wanted.groupBy("block", "chunk").cogroup(shelves.groupBy("shelf", "part")).applyInArrow(
            _best_in_block(mean, n), "user_id long, isbn string, score double")

    found = best_of(people.select("*", F.lit(None).cast("double").alias("least"), F.lit(0).cast("long").alias("block")))
    if not catalogue.where("block > 0").isEmpty():
        found = materialize(found)
        reached = found.groupBy("user_id").agg(F.when(F.count(F.lit(1)) == n, F.min("score")).alias("least"))
        more = materialize(_open_blocks(people.join(reached, "user_id", "left"), catalogue, mean))
        found = found.unionByName(best_of(more))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "isbn")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "user_id", "rank", "isbn", "score")


def regression_pipeline(vocabulary: DataFrame, reg: float = 0.1) -> Pipeline:
    """Feature steps and a squared-loss linear model with an L2 penalty.

    ``vocabulary`` (see ``title_vocabulary``) gives the title terms and their
    weights; as it holds no stop words, none are counted.  Authors and
    publishers are hashed to indicators of a fixed width, so the model doesn't
    grow with them and takes values it has never seen.
    """
    terms = vocabulary.orderBy("term_index").collect()  # at most VOCABULARY_SIZE
    spelled = CountVectorizerModel.from_vocabulary([t["term"] for t in terms] or [""], "title_tokens", "title_tf")
    return Pipeline(stages=[
        SQLTransformer(statement=(
            "SELECT *, CAST(year AS DOUBLE) AS year_d, CAST(n_ratings AS DOUBLE) AS n_d, "
            "COALESCE(title, '') AS title_s FROM __THIS__"
        )),
        RegexTokenizer(inputCol="title_s", outputCol="title_tokens", pattern=rf"[{WORD}]{{2,}}", gaps=False),
        spelled,
        ElementwiseProduct(inputCol="title_tf", outputCol="title_weights",
                           scalingVec=Vectors.dense([t["idf"] for t in terms] or [0.0])),
        Normalizer(inputCol="title_weights", outputCol="title_vec", p=2.0),
        FeatureHasher(inputCols=["author", "publisher"], outputCol="categories", numFeatures=CATEGORY_WIDTH),
        Imputer(inputCols=["year_d"], outputCols=["year_f"], strategy="mean"),
        VectorAssembler(inputCols=["year_f", "n_d"], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="numbers_z", withMean=True, withStd=True),
        VectorAssembler(inputCols=["title_vec", "categories", "numbers_z"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0, maxIter=100),
    ])


def load_regression(spark: SparkSession, path: str) -> PipelineModel:
    """A saved regression pipeline, loaded in the given session."""
    return PipelineModel.read().session(spark).load(path)


def predictions_only(model: PipelineModel, books: DataFrame) -> DataFrame:
    """isbn, target and prediction from a fitted regression pipeline."""
    return model.transform(books).select("isbn", F.col("y").cast("double"), F.col("prediction").cast("double"))


def constant_error(train: DataFrame, test: DataFrame, label: str) -> float:
    """Error of predicting the training mean of ``label`` for every test row."""
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.avg(F.abs(F.col(label) - F.lit(mean)))).first()[0]

"""Jobs that fit text models on labelled chat texts, save them and report their error."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import lemmas as L
from samovar.operators import text_models as M
from samovar.operators.lexicon import first_parse_lemmas
from samovar.operators.ratings import split_side
from samovar.sources.files import fresh_folder
from samovar.sources.tables import read_table

log = logging.getLogger(__name__)


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows; equal texts fall on the same side."""
    sided = rows.withColumn("side", split_side("text"))
    return sided.where("side = 'train'").drop("side"), sided.where("side = 'test'").drop("side")


def train_mood_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """Fit the three-class mood model and save it: its folder, the training and the held-out rows."""
    train, test = _sides(read_table(spark, data_dir, "sentiment_labels").where("sentiment in (0, 1, 2)"))
    folder = fresh_folder(spark, "mood_model")
    M.fit_mood(train).write().save(f"{folder}/model")
    return folder, train, test


def train_name_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """Fit the name recogniser and save it: its folder, the training and the held-out rows."""
    train, test = _sides(read_table(spark, data_dir, "name_labels"))
    folder = fresh_folder(spark, "name_model")
    M.fit_names(train).write().save(f"{folder}/model")
    return folder, train, test


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out texts with the saved mood model's class; its accuracy is logged and saved beside it."""
    folder, train, test = train_mood_model(spark, data_dir)
    scored = M.classify_mood(PipelineModel.load(f"{folder}/model"), test, "text")
    scored.select("text_id", "sentiment", "prediction").write.parquet(f"{folder}/predictions")
    result = spark.read.parquet(f"{folder}/predictions")
    result.agg(F.avg((F.col("sentiment") == F.col("prediction")).cast("double")).alias("accuracy"),
               F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{folder}/errors")
    log.info("sentiment_classifier: %s", spark.read.parquet(f"{folder}/errors").first())
    return result


def name_recognizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out texts with the names that the saved recogniser finds; its scores are logged and saved beside it."""
    folder, _, test = train_name_model(spark, data_dir)
    found = M.find_names(PipelineModel.load(f"{folder}/model"), test, "text_id", "text")
    lists = found.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("position", "entity"))).alias("found"))
    test.select("text_id", "names").join(lists, "text_id", "left").select(
        "text_id", "names", F.coalesce(F.col("found.entity"), F.array().cast("array<string>")).alias("found")
    ).write.parquet(f"{folder}/found")
    result = spark.read.parquet(f"{folder}/found")
    M.name_scores(result).write.parquet(f"{folder}/errors")
    log.info("name_recognizer: %s", spark.read.parquet(f"{folder}/errors").first())
    return result


def lemma_guesser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out word forms with the lemma that the saved endings give them; the accuracy is logged and saved.

    A lemma is held out with all its forms, so none of them was seen in learning.
    """
    forms = first_parse_lemmas(read_table(spark, data_dir, "word_forms")).withColumn("side", split_side("lemma"))
    folder = fresh_folder(spark, "lemma_model")
    L.learn_endings(forms.where("side = 'train'")).write.parquet(f"{folder}/endings")
    held_out = forms.where("side = 'test'").select("token", "lemma")
    guesses = L.guess_lemmas(held_out, spark.read.parquet(f"{folder}/endings"))
    held_out.join(guesses, "token").write.parquet(f"{folder}/guesses")
    result = spark.read.parquet(f"{folder}/guesses")
    right = lambda c: F.avg((F.col("lemma") == F.col(c)).cast("double"))
    result.agg(right("guess").alias("accuracy"), right("token").alias("unchanged_accuracy"),
               F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{folder}/errors")
    log.info("lemma_guesser: %s", spark.read.parquet(f"{folder}/errors").first())
    return result

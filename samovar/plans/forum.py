"""Jobs that read the server's forum next to its chat."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.operators import topics
from samovar.operators.lexicon import first_parse_lemmas, lexicon_words, stop_word_set
from samovar.operators.messages import without_markup
from samovar.operators.processing import process_sessions
from samovar.operators.spelling import one_edit_away
from samovar.plans.chat import cleaned, word_lists
from samovar.sources.files import fresh_folder, materialize
from samovar.sources.tables import read_table


log = logging.getLogger(__name__)


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum posts cleaned like chat messages: no tags or links, the alphabet only, no empty ones."""
    posts = read_table(spark, data_dir, "forum_posts").withColumn("content", without_markup("text"))
    return posts.where("content <> ''").select("post_id", T.keep_alphabet("content").alias("content"))


def misspelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown words of chat and forum with each known word one edit away, and whether that one is obscene."""
    texts = cleaned(spark, data_dir).select("content").unionByName(clean_posts(spark, data_dir).select("content"))
    used = texts.select(F.explode(T.tokens(F.lower("content"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_uses"))
    listed = lexicon_words(word_lists(spark, data_dir)).select("word", (F.col("list_name") == "obscene").alias("bad"))
    forms = [read_table(spark, data_dir, t).select(F.col("token").alias("word"), F.lit(False).alias("bad"))
             for t in ("word_forms", "lemma_parses")]
    known = materialize(forms[0].union(forms[1]).union(listed).groupBy("word").agg(F.max("bad").alias("is_obscene")))
    unknown = materialize(used.join(known, "word", "left_anti"))
    pairs = one_edit_away(unknown.select("word"), known.where("word <> ''").select("word"))
    return pairs.join(unknown, "word").join(known.withColumnRenamed("word", "meant"), "meant").select(
        "word", "meant", "n_uses", "is_obscene")


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id and the lemmas of each post without stop words; posts that have none left out."""
    forms = read_table(spark, data_dir, "word_forms").unionByName(read_table(spark, data_dir, "lemma_parses"))
    texts = process_sessions(clean_posts(spark, data_dir), first_parse_lemmas(forms),
                             stop_word_set(word_lists(spark, data_dir)), ["post_id"])
    return texts.where("content <> ''").select("post_id", F.split("content", " ").alias("words"))


def forum_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's main topic by the saved topic model; every topic's strongest words are saved beside it."""
    folder = fresh_folder(spark, "forum_topics")
    words = materialize(post_words(spark, data_dir))
    topics.fit_topics(words).write().save(f"{folder}/model")
    model = PipelineModel.read().session(spark).load(f"{folder}/model")
    topics.strongest_words(model).write.parquet(f"{folder}/words")
    topics.main_topics(model, words, "post_id").write.parquet(f"{folder}/topics")
    log.info("forum_topics: model, words and topics in %s", folder)
    return spark.read.parquet(f"{folder}/topics")

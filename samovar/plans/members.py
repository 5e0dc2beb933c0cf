"""Jobs about chat members and channels over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.functions.text import word_count
from samovar.functions.timeparse import utc_date
from samovar.operators import members as M
from samovar.operators.numeric import merged_moments, moment_summaries
from samovar.operators.sessions import assign_sessions
from samovar.plans.chat import cleaned, ingested, processed
from samovar.sources.files import fresh_folder


def session_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between an author's messages by length, with the sessions each length would give."""
    return M.gap_profile(cleaned(spark, data_dir))


def author_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names of each author_id over time; exactly one is current."""
    return M.name_periods(ingested(spark, data_dir, ["author_id", "author", "created_at"]))


def channel_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per channel and Moscow hour of day."""
    return M.channel_hours(assign_sessions(cleaned(spark, data_dir)), ingested(spark, data_dir, ["channel"]))


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's 20 most characteristic words."""
    return M.keywords(processed(spark, data_dir))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members ranked by mentions from members who are themselves much mentioned."""
    return M.influence(ingested(spark, data_dir, ["author_id", "mentions"]))


def reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers whom, how often and how fast."""
    return M.reply_pairs(ingested(spark, data_dir, ["channel", "author_id", "created_at"]))


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each month's newcomers write in later months."""
    return M.retention(ingested(spark, data_dir, ["author_id", "created_at"]))


def length_summaries(clean: DataFrame) -> DataFrame:
    """Per author and day of cleaned messages: the summary of their numbers of words."""
    lengths = clean.where("author is not null and created_at is not null").select(
        "author", utc_date("created_at").alias("day"), word_count("content").alias("n_words"))
    return moment_summaries(lengths, ["author", "day"], "n_words")


def message_length_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of each author's message lengths by day, month and year, all from daily summaries saved as a table."""
    folder = fresh_folder(spark, "message_length_trends")
    length_summaries(cleaned(spark, data_dir)).write.parquet(folder)
    periods = F.explode(F.array(*[F.struct(
        F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year")],
        F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")))).alias("p")
    daily = spark.read.parquet(folder).select("*", periods).select("*", "p.*")
    return merged_moments(daily, ["author", "period", "period_start"]).withColumnRenamed("mean", "mean_words")

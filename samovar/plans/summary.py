"""Per-author profile combining the chat, lexicon, GIF and activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.operators import lexicon as L
from samovar.operators import links as G
from samovar.operators import processing as P
from samovar.plans import chat, gifs
from samovar.sources.files import materialize


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author with messages, sessions, words, lexicon hits, images and peak hour.

    Every figure is a grouped aggregate keyed by author, so the parts are
    joined on that key.  Messages and sessions, which several figures read, are
    worked out once and stored.  Missing figures are 0, and the peak hour is NULL for
    an author with no timed session.
    """
    clean = materialize(chat.cleaned(spark, data_dir))
    authors = clean.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    processed = materialize(chat.processed(spark, data_dir, clean))
    sessions = processed.where(F.col("author").isNotNull()).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    obscene = L.word_list(chat.word_lists(spark, data_dir), "obscene")
    lexicon = P.per_author_lexicon(P.lexicon_hits(processed, obscene)).select(
        "author", F.col("total_words").alias("n_words"), F.col("total_hits").alias("n_hits")
    )
    images = G.image_counts(gifs.resolved(spark, data_dir)).groupBy("author").agg(
        F.count(F.lit(1)).alias("n_images")
    )
    hours = P.hourly_activity(processed)
    best = Window.partitionBy("author").orderBy(F.col("sessions").desc(), F.col("hour").asc())
    peak = hours.withColumn("r", F.row_number().over(best)).where("r = 1").select(
        "author", F.col("hour").alias("peak_hour")
    )
    out = (
        authors.join(sessions, "author", "left").join(lexicon, "author", "left")
        .join(images, "author", "left").join(peak, "author", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "author",
        F.col("n_messages").cast("long"),
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in ("n_sessions", "n_words", "n_hits", "n_images")],
        F.col("peak_hour").cast("int"),
    )

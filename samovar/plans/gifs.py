"""GIF jobs: which images each author posts most, resolved through fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import links as G
from samovar.operators.as_of import latest_before
from samovar.plans.chat import ingested
from samovar.sources.files import fresh_folder
from samovar.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.first_link(G.link_messages(ingested(spark, data_dir, ["author", "content"])))


def _images(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.page_images(read_table(spark, data_dir, "link_pages"))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted GIF links with the image of their page's latest successful fetch."""
    return G.resolve(_links(spark, data_dir), _images(spark, data_dir))


def gif_link_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with an author whose raw content mentions the GIF host."""
    return G.link_messages(ingested(spark, data_dir, ["author", "content"]))


def first_gif_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first GIF view link of each such message, NULL when none."""
    return _links(spark, data_dir)


def page_og_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct page fetch with its status and og:image address."""
    return _images(spark, data_dir)


def resolve_gif_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted link that resolves, with its direct image address."""
    return resolved(spark, data_dir)


def gif_counts_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author and resolved image."""
    return G.image_counts(resolved(spark, data_dir))


def distinct_gifs_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct resolved images per author."""
    return G.distinct_images(resolved(spark, data_dir))


def approx_distinct_gifs_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct resolved images per author."""
    return G.approx_distinct_images(resolved(spark, data_dir))


def gif_link_resolution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted links by how their resolution ended: links and distinct links."""
    return G.resolution_stats(_links(spark, data_dir), _images(spark, data_dir))


def gif_images_when_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posted link with the image that its page showed then, by the page's latest fetch up to that time."""
    messages = ingested(spark, data_dir, ["author", "content", "created_at"])
    links = G.first_link(G.link_messages(messages)).where("link is not null").withColumnRenamed("link", "url")
    posted = links.join(messages.select("id", "ts"), "id")
    fetches = _images(spark, data_dir).select("url", F.col("fetched_at").alias("ts"), "status", "image_url")
    return latest_before(posted, fetches, "url", "ts").select(
        "id", "author", F.col("url").alias("link"), F.col("event.ts").alias("fetched_at"),
        F.when(F.col("event.status") == 200, F.col("event.image_url")).alias("image_url"))


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_images(G.image_counts(resolved(spark, data_dir)), 20)


def top_gifs_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 images per author; the HTML table of each author is written as its own file."""
    out = fresh_folder(spark, "top_gifs_per_author")
    _top(spark, data_dir).write.parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    G.write_reports(G.html_reports(table), out + "/html")
    return table


def gif_report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """One HTML document per author, also written as one file per author."""
    reports = G.html_reports(_top(spark, data_dir))
    out = fresh_folder(spark, "gif_report_html")
    reports.write.parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    G.write_reports(table, out + "/html")
    return table

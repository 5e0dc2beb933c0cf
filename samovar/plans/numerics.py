"""Numeric jobs: matrix pair checks and products, curves, moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import numeric as N
from samovar.plans.chat import kept_sessions
from samovar.sources.tables import read_table


def _mats(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "matrix_shapes"), read_table(spark, data_dir, "matrix_entries")


def matrix_pair_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix pair: product shape and 'ok', 'inner_mismatch' or 'bad_index'."""
    return N.pair_checks(*_mats(spark, data_dir))


def matrix_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells of A x B for every valid pair."""
    shapes, entries = _mats(spark, data_dir)
    return N.sparse_products(N.pair_checks(shapes, entries), shapes, entries)


def dense_matrix_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of A x B for every valid pair, zeros included."""
    shapes, entries = _mats(spark, data_dir)
    return N.dense_products(N.pair_checks(shapes, entries), shapes, entries)


def curve_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting points of each pair of quadratics, or why there are none."""
    return N.intersections(read_table(spark, data_dir, "quadratic_pairs"))


def curve_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extremum point of each parsable quadratic."""
    return N.vertices(read_table(spark, data_dir, "quadratic_pairs"))


def sample_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness and excess kurtosis per series, rounded to 2 places."""
    return N.moments(read_table(spark, data_dir, "sample_values"), "series_id", "x")


def session_length_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of each author's session sizes."""
    sessions = kept_sessions(spark, data_dir).where(F.col("author").isNotNull())
    return N.moments(sessions.withColumn("size", F.col("n_messages").cast("double")), "author", "size")

"""The cosine join of ratings against dense NumPy products, on ratings made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from samovar.operators import similar


@pytest.mark.parametrize("products", [similar.TASK_PRODUCTS, 2_000])
def test_similar_books_equal_dense_products(spark, monkeypatch, products):
    monkeypatch.setattr(similar, "TASK_PRODUCTS", products)
    monkeypatch.setattr(similar, "READER_BLOCK", 50)
    rng = np.random.default_rng(1)
    rated = rng.random((60, 200)) < 0.08
    rated[0] = True  # one reader has rated every book
    rated[:, 3] = True  # and one book every reader
    rated[1] = False
    rated[1, :3] = True
    stars = rng.integers(1, 11, rated.shape).astype(float)
    stars[1] = 7  # no deviation at all
    stars[:, 8] = stars[:, 9]  # two equal books
    rows = [(int(u), f"b{b:03}", float(stars[u, b]), 1) for u, b in zip(*np.nonzero(rated))]
    table = spark.createDataFrame(rows, "user_id long, isbn string, rating double, n long")
    got = {(r["isbn"], r["rank"]): (r["similar_isbn"], r["similarity"], r["n_common"])
           for r in similar.similar_books(table).collect()}

    apart = np.where(rated, stars - (stars * rated).sum(1, keepdims=True) / rated.sum(1, keepdims=True), 0)
    apart[np.abs(apart) < 1e-9] = 0
    norm = np.sqrt((apart**2).sum(0))
    common = rated.T.astype(int) @ rated
    with np.errstate(invalid="ignore", divide="ignore"):
        cosine = np.round(apart.T @ apart / np.outer(norm, norm), 9)
    want = {}
    for b in range(200):
        partners = [o for o in range(200) if o != b and common[b, o] >= 3 and cosine[b, o] > 0]
        for rank, o in enumerate(sorted(partners, key=lambda o: (-cosine[b, o], o))[:10], 1):
            want[f"b{b:03}", rank] = (f"b{o:03}", cosine[b, o], common[b, o])
    assert got.keys() == want.keys()
    for key, (isbn, value, n) in want.items():
        assert got[key][0] == isbn and got[key][2] == n and abs(got[key][1] - value) < 2e-9


def test_no_ratings_give_no_books(spark):
    assert similar.similar_books(spark.createDataFrame([], "user_id long, isbn string, rating double")).count() == 0


def test_ratings_travel_no_more_often_for_readers_of_many_books(spark, monkeypatch):
    """Each rating goes to one task per pair of blocks, and books that too few have rated go to none."""
    monkeypatch.setattr(similar, "READER_BLOCK", 50)
    books = spark.range(600).select(F.format_string("b%03d", "id").alias("isbn"), F.col("id").alias("b"))
    table = spark.range(4).join(books, (F.col("id") < 3) | (F.col("b") < 10)).unionByName(
        spark.range(9, 10).join(books.withColumn("isbn", F.concat(F.lit("rare"), "isbn")))
    ).select(F.col("id").alias("user_id"), "isbn", (1 + F.pmod(F.xxhash64("id", "b"), F.lit(10))).cast("double").alias("rating"))
    rated, kept = similar._unit_vectors(table, 3)
    assert kept.count() == 600 and rated.count() == 1810
    for side in similar._block_pairs(rated):
        assert side.agg(F.sum(F.size("users"))).first()[0] == 1810 * similar.BLOCKS

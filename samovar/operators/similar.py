"""Books that the same readers rated alike: an exact top-k cosine join of sparse rating vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions.arrays import ranges
from samovar.sources.files import materialize

# Deviations below this size are rounding errors of a reader's mean.
NO_DEVIATION = 1e-9
# Products of ratings that a task works out at once.
TASK_PRODUCTS = 2_000_000
# Ratings travel in packs of about this many.
READER_BLOCK = 10_000
# Books are dealt to this many blocks, or to more if a block would hold too many ratings.
BLOCKS = 8
BLOCK_RATINGS = 4_000_000


def _unit_vectors(ratings: DataFrame, min_raters: int) -> tuple[DataFrame, DataFrame]:
    """(user_id, book, value), each book's deviations from its readers' means scaled to length one, and (book, isbn).

    ``book`` is a number that rises with isbn.  Books without any deviation drop
    out, and so do those with fewer than ``min_raters`` ratings.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    apart = F.col("rating") - F.col("mean")
    apart = ratings.join(means, "user_id").select(
        "user_id", "isbn", F.when(F.abs(apart) < NO_DEVIATION, 0.0).otherwise(apart).alias("apart"))
    apart = materialize(apart)
    norms = apart.groupBy("isbn").agg(
        F.sqrt(F.sum(F.col("apart") * F.col("apart"))).alias("norm"), F.count(F.lit(1)).alias("raters"))
    books = materialize(norms.where((F.col("norm") > 0) & (F.col("raters") >= min_raters)).orderBy("isbn").select(
        "isbn", "norm", F.monotonically_increasing_id().alias("book")))
    rated = apart.join(books, "isbn").select("user_id", "book", (F.col("apart") / F.col("norm")).alias("value"))
    return materialize(rated), books.select("book", "isbn")


def _block_pairs(rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Packs of ratings for every pair of book blocks: those of block ``own`` and those of block ``other``."""
    n = rated.count()
    blocks = max(min(BLOCKS, 1 + n // READER_BLOCK), 1 + n // BLOCK_RATINGS)
    packs = rated.groupBy(
        F.pmod(F.xxhash64("book"), F.lit(blocks)).alias("block"),
        F.pmod(F.xxhash64("user_id", "book"), F.lit(1 + n // blocks // READER_BLOCK)).alias("pack"),
    ).agg(*(F.collect_list(c).alias(f"{c.removesuffix('_id')}s") for c in ("user_id", "book", "value")))
    packs = materialize(packs.drop("pack"))
    every = F.explode(F.sequence(*(F.lit(x).cast("long") for x in (0, blocks - 1))))
    # Many partitions, as a task per pair is wanted: by size alone, Spark would put several into one.
    return tuple(
        packs.select(mine, theirs, "users", "books", "values").repartition(4 * blocks * blocks, "own", "other")
        for mine, theirs in ((F.col("block").alias("own"), every.alias("other")), (every.alias("own"), F.col("block").alias("other"))))


def _flat(packs: pa.Table) -> list[np.ndarray]:
    return [packs.column(c).combine_chunks().flatten().to_numpy() for c in ("users", "books", "values")]


def _best_partners(top: int, min_common: int, at_once: int):
    """For all ratings of two blocks of books: the best partners in the second block for each book of the first."""

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        users, partner, weight = _flat(others)
        by_user = np.argsort(users, kind="stable")
        users, weight = users[by_user], weight[by_user]
        partners, column = np.unique(partner[by_user], return_inverse=True)
        readers, book, value = _flat(own)
        by_book = np.lexsort((readers, book))
        readers, book, value = readers[by_book], book[by_book], value[by_book]
        first = np.searchsorted(users, readers)
        lengths = np.searchsorted(users, readers, "right") - first

        def sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Partners, products and numbers of common readers for the ratings a to b of a book."""
            done = np.cumsum(lengths[a:b])
            if done[-1] * 8 < len(partners):
                at = ranges(first[a:b], lengths[a:b])
                found, place = np.unique(column[at], return_inverse=True)
                return found, np.bincount(place, weight[at] * np.repeat(value[a:b], lengths[a:b])), np.bincount(place)
            product, common = np.zeros(len(partners)), np.zeros(len(partners), np.int64)
            cuts = a + np.unique(np.append(np.searchsorted(done, np.arange(0, done[-1], at_once)), b - a))
            for c, d in zip(cuts[:-1], cuts[1:]):
                at = ranges(first[c:d], lengths[c:d])
                product += np.bincount(column[at], weight[at] * np.repeat(value[c:d], lengths[c:d]), len(partners))
                common += np.bincount(column[at], minlength=len(partners))
            return np.arange(len(partners)), product, common

        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        borders = np.append(np.flatnonzero(np.diff(book, prepend=book[:1] - 1)), len(book))
        for a, b in zip(borders[:-1], borders[1:]):
            other, product, common = sums(a, b)
            keep = np.flatnonzero(common >= min_common)
            keep = keep[(product[keep] > 0) & (partners[other[keep]] != book[a])]
            product = np.round(product[keep], 9)
            if len(keep) > top:
                likely = product >= np.partition(product, -top)[-top]
                keep, product = keep[likely], product[likely]
            best = np.lexsort((keep, -product))[:top]
            best = best[product[best] > 0]
            found.append((np.full(len(best), book[a]), partners[other[keep[best]]], product[best], common[keep[best]]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("book", "partner", "similarity", "n_common"), columns)))

    return run


def similar_books(ratings: DataFrame, top: int = 10, min_common: int = 3) -> DataFrame:
    """Each book's ``top`` most similar books by how the same readers rated both.

    ``ratings`` has one row per (user_id, isbn).  The similarity of two books is
    the cosine of their ratings' deviations from each reader's mean, over all
    readers of either; pairs with fewer than ``min_common`` common readers or
    no positive similarity don't count.  Equal similarities rank by isbn.

    Books are dealt to a few blocks, and a task compares all ratings of two
    blocks.  So a rating travels twice per block, however many books its reader
    has rated, and only each book's best partners in a block are passed on.

    Returns isbn, rank, similar_isbn, similarity and n_common.
    """
    rated, books = _unit_vectors(ratings.select("user_id", "isbn", "rating"), min_common)
    own, others = _block_pairs(rated)
    found = own.groupBy("own", "other").cogroup(others.groupBy("own", "other")).applyInArrow(
        _best_partners(top, min_common, TASK_PRODUCTS), "book long, partner long, similarity double, n_common long")

    order = Window.partitionBy("book").orderBy(F.desc("similarity"), "partner")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(books, "book").join(
        books.select(F.col("book").alias("partner"), F.col("isbn").alias("similar_isbn")), "partner").select(
        "isbn", "rank", "similar_isbn", "similarity", "n_common")

"""Table-scale numerics: matrix products, quadratic curves and sample moments.

The product of two matrices is cut into square blocks of side ``block``.  The
entries of A's rows and B's columns of a block are sent to it as tiles, sorted
along the inner dimension, and a task adds up one pair of tiles after the other
with NumPy.  So it holds one block and two tiles, however large the matrices
are, its work follows the entries, and finished cells are not shuffled.  Only
with a very long inner dimension several tasks share a block, whose cells Spark
then adds up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal, getcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.functions.arrays import ranges
from samovar.sources.files import materialize

DEFAULT_BLOCK = 2048
# Tiles along the inner dimension that one task adds up for a block.
TILES_PER_TASK = 512
# Tasks that blocks are dealt to, at most.
MAX_TASKS = 20_000


# ---- matrices ---------------------------------------------------------------

def pair_checks(shapes: DataFrame, entries: DataFrame) -> DataFrame:
    """Per pair: product shape and 'inner_mismatch', 'bad_index' or 'ok'."""
    sides = shapes.groupBy("pair_id").agg(
        F.max(F.when(F.col("side") == "A", F.col("n_rows"))).alias("m"),
        F.max(F.when(F.col("side") == "A", F.col("n_cols"))).alias("k"),
        F.max(F.when(F.col("side") == "B", F.col("n_rows"))).alias("k2"),
        F.max(F.when(F.col("side") == "B", F.col("n_cols"))).alias("n"),
    )
    dims = shapes.select("matrix_id", "pair_id", "n_rows", "n_cols")
    outside = (
        (F.col("row_idx") < 0) | (F.col("row_idx") >= F.col("n_rows"))
        | (F.col("col_idx") < 0) | (F.col("col_idx") >= F.col("n_cols"))
    )
    bad = entries.join(dims, "matrix_id").groupBy("pair_id").agg(F.max(outside.cast("int")).alias("bad"))
    status = (
        F.when(~F.col("k").eqNullSafe(F.col("k2")), "inner_mismatch")
        .when(F.coalesce(F.col("bad"), F.lit(0)) == 1, "bad_index")
        .otherwise("ok")
    )
    return sides.join(bad, "pair_id", "left").select(
        "pair_id", F.col("m").alias("n_rows"), F.col("n").alias("n_cols"), status.alias("status")
    )


# Largest integer a float64 holds exactly; products of tiles below it are computed with BLAS.
EXACT_FLOAT_LIMIT = 2 ** 53
# BLAS does so many multiplications of full tiles in the time of one between single entries.
DENSE_GAIN = 256
# Single multiplications, and cells of a finished block, that are held at once.
AT_ONCE = 1 << 20

BLOCK_SCHEMA = "pair_id long, row_idx long, col_idx long, value long"


def _add_product(total: np.ndarray, a: tuple, b: tuple, inner: int) -> None:
    """Add the product of two tiles, each given as rows, columns and values of its entries, to ``total``."""
    (i, k, x), (row, j, y) = a, b
    by_row = np.argsort(row, kind="stable")
    row, j, y = row[by_row], j[by_row], y[by_row]
    first = np.searchsorted(row, k)
    lengths = np.searchsorted(row, k, "right") - first
    if lengths.sum() * DENSE_GAIN > total.size * inner:
        left, right = np.zeros((len(total), inner), np.int64), np.zeros((inner, total.shape[1]), np.int64)
        np.add.at(left, (i, k), x)
        np.add.at(right, (row, j), y)
        if float(np.abs(left).max()) * float(np.abs(right).max()) * inner < EXACT_FLOAT_LIMIT:
            total += np.rint(left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
        else:
            total += left @ right
        return
    done = np.cumsum(lengths)
    cuts = np.unique(np.append(np.searchsorted(done, np.arange(0, lengths.sum(), AT_ONCE), "right"), len(done)))
    for start, end in zip(np.append(0, cuts[:-1]), cuts):
        some = lengths[start:end]
        at = ranges(first[start:end], some)
        np.add.at(total.reshape(-1), np.repeat(i[start:end].astype(np.int64) * total.shape[1], some) + j[at],
                  np.repeat(x[start:end], some) * y[at])


def _block_products(block: int, inner: int, zeros: bool):
    """Cells of each block from its tiles, which come sorted by block and inner tile, A's before B's."""

    def cells(place: tuple, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        pair, bi, bj, part = place
        step = max(1, AT_ONCE // total.shape[1])
        for top in range(0, len(total), step):
            some = total[top:top + step]
            i, j = np.indices(some.shape).reshape(2, -1) if zeros and part == 0 else np.nonzero(some)
            yield pa.record_batch({
                "pair_id": np.full(len(i), pair), "row_idx": i + (bi * block + top), "col_idx": j + bj * block, "value": some[i, j]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = total = left = None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("pair_id", "bi", "bj", "part", "bk", "side", "n_rows", "n_cols")))
            for at, (*here, bk, side, n_rows, n_cols) in enumerate(keys):
                if here != place:
                    if place:
                        yield from cells(place, total)
                    place, left = here, None
                    total = np.zeros((min(block, n_rows - here[1] * block), min(block, n_cols - here[2] * block)), np.int64)
                tile = tuple(batch.column(c)[at].values.to_numpy() for c in "rcv") if side else None
                if side == "A":
                    left = bk, tile
                elif side == "B" and left and left[0] == bk:
                    _add_product(total, left[1], tile, inner)
        if place:
            yield from cells(place, total)

    return run


def _products(checks: DataFrame, shapes: DataFrame, entries: DataFrame, block: int, zeros: bool) -> DataFrame:
    """Cells of A x B for every pair whose checks are 'ok': all of them, or without ``zeros`` the others."""
    inner = max(1, block // 4)
    depth = shapes.where("side = 'A'").groupBy("pair_id").agg(
        F.greatest(F.ceil(F.max("n_cols") / (inner * TILES_PER_TASK)), F.lit(1)).alias("parts"))
    pairs = materialize(checks.where("status = 'ok' and n_rows > 0 and n_cols > 0").drop("status").join(depth, "pair_id"))
    count = lambda n: F.ceil(F.col(n) / block)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), count(n) - 1))
    size = pairs.agg(F.sum(count("n_rows") * count("n_cols") * F.col("parts").cast("double")).alias("blocks"), F.max("parts").alias("parts")).first()

    known = entries.where(F.col("value").isNotNull() & (F.col("value") != 0)).join(
        shapes.select("matrix_id", "pair_id", "side"), "matrix_id").join(pairs.select("pair_id"), "pair_id", "left_semi")

    def tiles(side: str, height: int, width: int, row: str, column: str) -> DataFrame:
        place = lambda c, n: F.floor(F.col(c) / n)
        within = lambda c, n: F.collect_list((F.col(c) % n).cast("int"))
        return known.where(F.col("side") == side).groupBy(
            "pair_id", "side", place("row_idx", height).alias(row), place("col_idx", width).alias(column)
        ).agg(within("row_idx", height).alias("r"), within("col_idx", width).alias("c"), F.collect_list("value").alias("v")).join(pairs, "pair_id")

    sent = tiles("A", block, inner, "bi", "bk").withColumn("bj", every("n_cols")).unionByName(
        tiles("B", inner, block, "bk", "bj").withColumn("bi", every("n_rows")))
    if zeros:  # blocks without entries have cells too
        sent = sent.unionByName(pairs.withColumn("bi", every("n_rows")).withColumn("bj", every("n_cols")).withColumn(
            "bk", F.lit(0).cast("long")), allowMissingColumns=True)
    sent = sent.withColumn("part", F.floor(F.col("bk") / TILES_PER_TASK))

    def multiplied(tiles: DataFrame) -> DataFrame:
        place = ["pair_id", "bi", "bj", "part"]
        # A fixed number of tasks, as a block's cells take far more room than its tiles.
        return tiles.repartition(int(min(size["blocks"] or 1, MAX_TASKS)), *place).sortWithinPartitions(*place, "bk", "side").mapInArrow(
            _block_products(block, inner, zeros), BLOCK_SCHEMA)

    if (size["parts"] or 1) == 1:
        return multiplied(sent)
    shared = multiplied(sent.where("parts > 1")).groupBy("pair_id", "row_idx", "col_idx").agg(F.sum("value").alias("value"))
    return multiplied(sent.where("parts = 1")).unionByName(shared if zeros else shared.where("value != 0"))


def sparse_products(checks: DataFrame, shapes: DataFrame, entries: DataFrame,
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """Non-zero cells of A x B for every pair whose checks are 'ok'; exact integers."""
    return _products(checks, shapes, entries, block, zeros=False)


def dense_products(checks: DataFrame, shapes: DataFrame, entries: DataFrame,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every cell of each valid product's shape, zeros included."""
    return _products(checks, shapes, entries, block, zeros=True)


# ---- quadratics -------------------------------------------------------------

_NUM = r"[+-]?[0-9]+(?:[.][0-9]+)?"
COEFFICIENTS = rf"^{_NUM}[{T.WS}]+{_NUM}[{T.WS}]+{_NUM}$"
POINT = "struct<x:double,y:double>"


def coefficients(col: Column) -> Column:
    """The three numbers of a curve as text, of any length, or NULL when it is not three numbers."""
    s = T.trim_ws(col)
    return F.when(s.rlike(COEFFICIENTS), F.split(s, rf"[{T.WS}]+"))


def _exact(*texts: list[str]) -> list[Decimal]:
    """The numbers in ``texts``, with the precision set so that sums and products of four of them are exact."""
    getcontext().prec = 60 + 4 * sum(len(x) for text in texts for x in text)
    return [Decimal(x) for text in texts for x in text]


def intersections(pairs: DataFrame) -> DataFrame:
    """Meeting points of the two quadratics of each pair.

    No built-in type holds numbers of any length, so tasks compute with exact decimals.
    """
    @F.udf(f"array<{POINT}>", useArrow=True)
    def meet(f, g):
        if f is None or g is None:
            return None
        a, b, c, a2, b2, c2 = _exact(f, g)
        da, db, dc = a - a2, b - b2, c - c2
        root = db * db - 4 * da * dc
        if not da:
            xs = [-dc / db] if db else []
        elif root > 0:
            xs = sorted((-db + sign * root.sqrt()) / (2 * da) for sign in (-1, 1))
        else:
            xs = [] if root else [-db / (2 * da)]
        # Adding zero turns -0.0 into 0.0.
        return [(float(x) + 0.0, float((a * x + b) * x + c) + 0.0) for x in xs]

    @F.udf("boolean", useArrow=True)
    def same(f, g):
        if f is None or g is None:
            return None
        numbers = _exact(f, g)
        return numbers[:3] == numbers[3:]

    curves = pairs.select("pair_id", coefficients(F.col("f")).alias("f"), coefficients(F.col("g")).alias("g"))
    met = curves.select("pair_id", same("f", "g").alias("same"), meet("f", "g").alias("points"))
    status = F.when(F.col("same").isNull(), "invalid").when(F.col("same"), "identical").otherwise("ok")
    return met.select("pair_id", status.alias("status"), F.when(~F.col("same"), F.col("points")).alias("points")).withColumn(
        "n_points", F.when(F.col("points").isNotNull(), F.size("points")))


def vertices(pairs: DataFrame) -> DataFrame:
    """Extremum of each parsable curve; NULL coordinates for a line."""
    @F.udf(POINT, useArrow=True)
    def vertex(curve):
        a, b, c = _exact(curve)
        return (float(-b / (2 * a)) + 0.0, float(c - b * b / (4 * a)) + 0.0) if a else None

    each = F.explode(F.create_map(F.lit("f"), coefficients(F.col("f")), F.lit("g"), coefficients(F.col("g"))))
    curves = pairs.select("pair_id", each.alias("curve", "numbers")).where("numbers is not null")
    return curves.withColumn("at", vertex("numbers")).select(
        "pair_id", "curve", F.col("at.x").alias("vertex_x"), F.col("at.y").alias("vertex_y"))


# ---- moments ----------------------------------------------------------------

def _round2(c: Column) -> Column:
    return F.bround(c, 2) + F.lit(0.0)


def moments(samples: DataFrame, key: str, value: str) -> DataFrame:
    """Population skewness and excess kurtosis per key, rounded half to even to 2 places.

    Both are NULL for a constant series; its extremes tell, as its computed
    variance depends on how the rows are partitioned.
    """
    varies = F.min(value) != F.max(value)
    return samples.groupBy(key).agg(
        F.count(value).alias("n"),
        F.when(varies, _round2(F.skewness(value))).alias("skewness"),
        F.when(varies, _round2(F.kurtosis(value))).alias("kurtosis"),
    )


def moment_summaries(samples: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: n, total, extremes and central moments, from which any union of groups follows."""
    n, spread = F.count(value), F.var_pop(value)
    shape = lambda c: F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
    return samples.groupBy(*keys).agg(
        n.alias("n"), F.sum(value).alias("total"), F.min(value).alias("low"), F.max(value).alias("high"),
        (n * spread).alias("m2"), (n * shape(F.skewness(value)) * F.pow(spread, 1.5)).alias("m3"),
        (n * F.when(F.min(value) != F.max(value), F.kurtosis(value) + 3).otherwise(0.0) * spread * spread).alias("m4"))


def merged_moments(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """n, mean, skewness and kurtosis (as in ``moments``) of larger groups, from their summaries alone."""
    whole = Window.partitionBy(*keys)
    d = F.col("total") / F.col("n") - F.sum("total").over(whole) / F.sum("n").over(whole)
    rows = summaries.where("n > 0").withColumn("d", d)
    n, d, m2, m3, m4 = (F.col(c) for c in ("n", "d", "m2", "m3", "m4"))
    size, varies = F.sum("n"), F.min("low") != F.max("high")
    second = F.sum(m2 + n * d * d) / size
    third = F.sum(m3 + 3 * d * m2 + n * d * d * d) / size
    fourth = F.sum(m4 + 4 * d * m3 + 6 * d * d * m2 + n * d * d * d * d) / size
    return rows.groupBy(*keys).agg(
        size.alias("n"), (F.sum("total") / size).alias("mean"),
        F.when(varies, _round2(third / F.pow(second, 1.5))).alias("skewness"),
        F.when(varies, _round2(fourth / (second * second) - 3)).alias("kurtosis"))

"""Whiten embeddings along the principal axes of an incrementally updated eigendecomposition."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.sources.files import materialize

COMPONENTS = 8
# Entries become whole numbers: floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Summaries that one task merges; more are merged in levels.
MERGED = 16
# Axes whose variance is below this share of the largest hold rounding errors only.
NO_VARIANCE = 1e-13


class Spectrum(NamedTuple):
    """Number and sums of vectors, and the eigenvalues and eigenvectors (columns) of their scatter."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(size: int) -> Spectrum:
    return Spectrum(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) for ascending poles: (index of the nearest pole, distance from it).

    There is one root above each pole.  Distances are found by halving their
    interval of floating-point numbers, so tiny ones keep all their digits.
    """
    size = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    at_half = 1 + (weights / (poles - poles[:, None] - half[:, None])).sum(1)
    below = (at_half >= 0) | (np.arange(size) == size - 1)
    nearest = np.arange(size) + ~below
    gaps = poles - poles[nearest][:, None]
    sign = np.where(below, 1.0, -1.0)
    low = np.zeros(size, np.int64)
    high = np.where(np.arange(size) == size - 1, 2 * half, half).view(np.int64)
    while (high - low > 1).any():
        middle = low + (high - low) // 2
        x = sign * middle.view(np.float64)
        with np.errstate(divide="ignore", over="ignore", invalid="ignore"):
            rises = (1 + (weights / (gaps - x[:, None])).sum(1) >= 0) == below
        low, high = np.where(rises, low, middle), np.where(rises, middle, high)
    return nearest, sign * high.view(np.float64)


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a matrix plus the outer product of ``direction`` with itself.

    Eigenvalues that the update leaves alone are deflated: those whose vector is
    orthogonal to ``direction``, and, after a reflection, all but one of equal ones.
    """
    order = np.argsort(values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    part = direction @ vectors
    size = part @ part
    if not size:
        return values, vectors
    near = 8 * np.finfo(float).eps * max(abs(values[-1]), size)
    first = 0
    while first < len(values):
        end = int(np.searchsorted(values, values[first] + near, "right"))
        if end - first > 1 and part[first:end].any():
            mirror = part[first:end].copy()
            length = np.sqrt(mirror @ mirror)
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.sqrt(mirror @ mirror)
            part[end - 1] = -np.copysign(length, part[end - 1])
            part[first:end - 1] = 0
            vectors[:, first:end] -= 2 * np.outer(vectors[:, first:end] @ mirror, mirror)
        first = end
    live = np.flatnonzero(np.abs(part) * np.sqrt(size) > near)
    poles = values[live]
    nearest, distance = _secular_roots(poles, part[live] ** 2)
    # Differences of poles and roots, by way of each root's own pole to keep their digits.
    apart = (poles[:, None] - poles[nearest]) - distance
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    # The direction for which these roots are exact gives orthogonal vectors.
    exact = np.sqrt(np.abs((apart / between).prod(1))) * np.sign(part[live])
    turn = exact[:, None] / apart
    turn /= np.sqrt((turn ** 2).sum(0))
    vectors[:, live] = vectors[:, live] @ turn
    values[live] = poles[nearest] + distance
    return values, vectors


def add_block(spectrum: Spectrum, block: np.ndarray) -> Spectrum:
    """Add the rows of ``block`` (whole numbers) to a spectrum, each as a centred direction."""
    n, sums = len(block), block.sum(0)
    rows = (block * n - sums) / n
    if n > block.shape[1]:
        # A rotation of the rows leaves their scatter as it is and makes all but these zero.
        rows = np.linalg.qr(rows, "r")
    return merge(spectrum, n, sums, rows)


def merge(spectrum: Spectrum, n: int, sums: np.ndarray, directions: np.ndarray) -> Spectrum:
    """Add ``n`` vectors, given by their sums and directions that make up their scatter."""
    values, vectors = spectrum.values, spectrum.vectors
    if spectrum.n:
        between = spectrum.sums / spectrum.n - sums / n
        directions = np.vstack([directions, between * np.sqrt(spectrum.n * n / (spectrum.n + n))])
    for direction in directions:
        values, vectors = add_direction(values, vectors, direction)
    return Spectrum(spectrum.n + n, spectrum.sums + sums, values, vectors)


def _packed(*arrays: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(a).tobytes() for a in arrays)


def _unpacked(data: bytes, size: int) -> Spectrum:
    sums = np.frombuffer(data, np.int64, size + 1)
    rest = np.frombuffer(data, np.float64, offset=8 * (size + 1))
    return Spectrum(int(sums[0]), sums[1:], rest[:size], rest[size:].reshape(size, size))


def _merge_spectra(parts: list[bytes], size: int) -> bytes:
    """Add every eigenpair of the later spectra to the first."""
    total = empty_spectrum(size)
    for part in (_unpacked(p, size) for p in parts):
        total = merge(total, part.n, part.sums, (part.vectors * np.sqrt(np.maximum(part.values, 0))).T) if total.n else part
    return _packed(np.array([total.n]), total.sums, total.values, total.vectors)


def _add_up(parts: list[bytes], size: int) -> bytes:
    return sum(np.frombuffer(p, np.float64) for p in parts).tobytes()


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` numbers as whole numbers, a row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    numbers = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.floor(numbers.astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def _gathered(rows: DataFrame, summary: Callable[[Iterator[np.ndarray]], bytes | None],
              combine: Callable[[list[bytes], int], bytes], size: int) -> bytes:
    """Summarise every partition's vectors and merge the summaries, MERGED at a time."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summary(_matrix(b.column("vector"), size) for b in batches if b.num_rows)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], ["part"])

    def merge_some(group: pa.Table) -> pa.Table:
        return pa.table({"part": pa.array([combine(group.column("part").to_pylist(), size)], pa.binary())})

    parts = materialize(rows.select("vector").mapInArrow(summarise, "part binary"))
    while (n := parts.count()) > 1:
        group = F.pmod(F.xxhash64("part"), F.lit(-(-n // MERGED)))
        parts = materialize(parts.groupBy(group).applyInArrow(merge_some, "part binary"))
    return parts.first()["part"]


def _exact_squares(rows: np.ndarray) -> list[int]:
    """Sum of squares of each row of whole numbers, exact at any size."""
    high, low = rows >> 26, rows & (2**26 - 1)
    return [(h << 52) + (m << 27) + l for h, m, l in zip(
        *(x.sum(1).tolist() for x in (high * high, high * low, low * low)))]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on their principal axes and scale each axis to variance one.

    ``vectors`` has vec_id and embedding.  Rows without a vector, with null or
    non-finite entries, or of another length than most rows are left out; other
    columns are ignored, and repeated rows count each.  Entries are turned into
    whole numbers first, so sums and ``deviation`` are exact.

    Every partition updates the eigenpairs of its vectors' scatter one direction
    at a time, the results are merged in the same way, and the covariance within
    the axes found, summed over all vectors, refines them to double precision.

    Returns one row per vector: vec_id, n, deviation (squared distance of n
    times the vector from the sums), whitened and explained (a number per
    component, by falling variance) and identity_error.  There are at most
    ``components`` and no more than axes with any variance.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    fine = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.size("embedding") > 0).where(fine).select("vec_id", entries.alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema + ", explained array<double>, identity_error double")
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size)

    def spectrum_of(blocks: Iterator[np.ndarray]) -> bytes | None:
        found = empty_spectrum(size)
        for block in blocks:
            found = add_block(found, block)
        return _packed(np.array([found.n]), found.sums, found.values, found.vectors) if found.n else None

    n, sums, _, axes = _unpacked(_gathered(rows, spectrum_of, _merge_spectra, size), size)

    def within_axes(blocks: Iterator[np.ndarray]) -> bytes | None:
        total = np.zeros((size, size))
        for block in blocks:
            part = ((block * n - sums) / n) @ axes
            total += part.T @ part
        return total.tobytes()

    inner = np.frombuffer(_gathered(rows, within_axes, _add_up, size), np.float64).reshape(size, size) / n
    values, turn = np.linalg.eigh(inner)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * values.max()]
    to_white = axes @ turn[:, kept] / np.sqrt(values[kept])
    explained = (values[kept] / np.trace(inner)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column("vector"), size) * n - sums
            white = (apart / n) @ to_white
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").cast(pa.int64()), pa.array(np.full(len(apart), n)),
                pa.array(_exact_squares(apart), pa.decimal128(38, 0)),
                pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "n", "deviation", "whitened"])

    found = materialize(rows.mapInArrow(project, schema))
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    w = [F.col("whitened")[i] for i in range(len(kept))]
    errors = found.agg(*[F.abs(F.covar_pop(w[i], w[j]) - int(i == j)) for i, j in pairs]).first() if pairs else [0.0]
    return found.withColumn("explained", F.array(*[F.lit(x) for x in explained]).cast("array<double>")).withColumn(
        "identity_error", F.lit(float(max(errors))))

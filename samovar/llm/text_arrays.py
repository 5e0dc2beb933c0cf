"""Text columns of Arrow batches as NumPy arrays, so whole batches are scanned at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Arrays made from text are up to eight times as wide as the text, so a batch
# is worked on in runs of whole documents of about this many bytes.
CHUNK_BYTES = 1 << 20

_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_runs(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, offsets in these bytes).

    Null reads as empty.  A text longer than ``limit`` is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def run_bounds(inside: np.ndarray, offsets: np.ndarray, kind: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of True bytes that never cross a document's border.

    With ``kind``, a run also ends where that array changes.
    """
    n = len(inside)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    if kind is not None:
        border[1:n] |= kind[1:] != kind[:-1]
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return (np.flatnonzero(inside & (~before | border[:-1])),
            np.flatnonzero(inside & (~after | border[1:])) + 1)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, by its bytes, their places and its length."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    at = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    place = (at - np.repeat(starts, lengths)).astype(np.uint64)
    value = mix(data[at].astype(np.uint64) + (place << np.uint64(8)) + np.uint64(1))
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return mix(np.add.reduceat(value, firsts) + lengths.astype(np.uint64))

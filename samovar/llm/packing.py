"""Pack token sequences into fixed training windows of balanced attention cost."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.functions.arrays import ranges
from samovar.llm.columns import text_bytes
from samovar.llm.text_arrays import run_bounds, text_runs

WINDOW = 4096
END_ID = 2
# Text per packing group; each group leaves at most one window part-filled.
GROUP_BYTES = 4 << 20
# Attention cost of a piece of n tokens: n * (LINEAR + n), in units of one
# quadratic term; the linear part stands for the layers' matrix products.
LINEAR = 6144
# Text encoded at a time.
RUN_BYTES = 4 << 20
# Units whose ids a Python worker remembers.
MAX_UNITS = 500_000


# How the tokenizer cuts normalised text into units that it encodes one by one.
UNITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _DIGIT, _SIGN, _WHOLE = 0, 1, 2, 4, 5
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[list(b" \t\n\r\x0b\x0c")] = _SPACE
_KINDS[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = _LETTER
_KINDS[list(b"0123456789")] = _DIGIT
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
# Letters of U+00C0 to U+00FF are 0xC3 and one of these bytes; capitals lie 32 below their small letters.
_LATIN = np.zeros(256, bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False
_FOLDED_LATIN = np.arange(256, dtype=np.uint8)
_FOLDED_LATIN[0x80:0x9F] += 32
_SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
# The tokenizer's model reads bytes as characters: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class UnitEncoder:
    """Token ids of single units, remembered between runs of text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())
        cuts = (steps.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.cuts_units = cuts[0].get("pattern") == {"Regex": UNITS} and [
            n["type"] for n in (steps.get("normalizer") or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        self._keep(pa.array([], pa.large_binary()), np.empty(0, np.int64), np.empty(0, "<u4"))

    def _keep(self, units: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.units, self.lengths, self.ids = units, lengths, ids

    def _encode(self, units: list[bytes]) -> list[list[int]]:
        # The tokenizer's text steps change nothing in small letters, so its model takes them at once.
        tokenize, small = self.tokenizer.model.tokenize, _SMALL_LETTERS.fullmatch
        found = [[t.id for t in tokenize(
            u.decode() if u.isascii() else u.decode("latin-1").translate(_BYTE_CHARACTERS))] if small(u) else None
            for u in units]
        rest = [i for i, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([units[i].decode() for i in rest], add_special_tokens=False)
        for i, ids in zip(rest, encoded):
            found[i] = ids.ids
        return found

    def __call__(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct units: where the ids of each start, how many there are, and all ids in one array."""
        at = pc.index_in(units, value_set=self.units)
        new = units.filter(at.is_null())
        found = self._encode(new.to_pylist())
        at = at.fill_null(-1).to_numpy().copy()
        at[at < 0] = np.arange(len(self.units), len(self.units) + len(new))
        lengths = np.concatenate((self.lengths, np.fromiter(map(len, found), np.int64, len(found))))
        ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), "<u4")))
        starts = np.cumsum(lengths) - lengths
        self._keep(pa.concat_arrays([self.units, new]), lengths, ids)
        if len(self.units) > MAX_UNITS:  # go on with those of this run
            each = lengths[at]
            self._keep(units, each, ids[ranges(starts[at], each)])
        return starts[at], lengths[at], ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> UnitEncoder:
    """A worker's encoder, loaded once."""
    return UnitEncoder(path)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded text, and starts and ends of its units.

    Words of ASCII and Latin-1 letters are cut as the tokenizer cuts them: runs
    of letters, single digits, runs of signs.  A word with any other character, an
    apostrophe or what may be a special token is one unit as it is spelled,
    since composing characters, folding case and cutting depend on each other there.
    """
    kinds = _KINDS[data]
    inside = kinds != _SPACE
    starts, ends = run_bounds(inside, offsets)
    folded = _FOLDED[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[_LATIN[data[latin + 1]]]
    kinds[latin] = kinds[latin + 1] = _LETTER
    folded[latin + 1] = _FOLDED_LATIN[data[latin + 1]]
    odd = (kinds != _LETTER) & (data >= 128) | (data == ord("'"))
    odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    whole = np.zeros(len(starts), bool)
    whole[np.searchsorted(starts, np.flatnonzero(odd), "right") - 1] = True
    starts, lengths = starts[whole], (ends - starts)[whole]
    at = ranges(starts, lengths)
    folded[at] = data[at]
    # Neighbouring digits are of two kinds in turn, so each is a unit.
    second = kinds[1::2]
    second[second == _DIGIT] = _DIGIT + 1
    kinds[at] = _WHOLE
    return folded, *run_bounds(inside, offsets, kinds)


def encode_texts(texts: pa.Array, path: str) -> list[bytes]:
    """Token ids of each text, as little-endian unsigned 32-bit bytes; a null text has none."""
    encoder, found = _encoder(path), []
    if not encoder.cuts_units:  # another tokenizer: let it read whole texts
        ids = encoder.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return [np.array(i.ids, "<u4").tobytes() for i in ids]
    for _, _, data, offsets in text_runs(texts, RUN_BYTES):
        folded, starts, ends = _units(data, offsets)
        bounds = np.concatenate(([0], np.cumsum(ends - starts)))
        units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(folded[_KINDS[data] != _SPACE])]).dictionary_encode()
        codes = units.indices.to_numpy()
        first, lengths, ids = encoder(units.dictionary)
        each = lengths[codes]
        end = np.concatenate(([0], np.cumsum(each)))
        tokens = ids[ranges(first[codes], each)]
        cuts = end[np.searchsorted(starts, offsets)]
        found += [tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return found


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and the ids of its whole text and a final ``end_id`` (little-endian 32-bit bytes)."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [x + end for x in encode_texts(part.column("text"), tokenizer_path)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def assign(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Place documents in windows: (document, start in it, length, window, offset in the window).

    There are just enough windows for all tokens.  Documents go in descending
    order, each to the window of lowest attention cost that has room left, and
    are cut where the room ends; so every window but one ends up full.
    """
    total = int(lengths.sum())
    if not total:
        return []
    count = -(-total // window)
    room = [window] * count
    room[-1] = total - window * (count - 1)
    size = room.copy()
    heap = [(0, i) for i in range(count)]
    placed = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            cost, i = heapq.heappop(heap)
            piece = min(left, room[i])
            placed.append((doc, start, piece, i, size[i] - room[i]))
            room[i] -= piece
            start += piece
            left -= piece
            if room[i]:
                heapq.heappush(heap, (cost + piece * (LINEAR + piece), i))
    return placed


def pack(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset in the sequence.  A document's ids end with END_ID, so null and
    empty texts are one token long.  Rows repeated with one doc_id are packed
    each; other columns are ignored.

    Documents are dealt to groups by a hash of their content, as many groups as
    the text's size asks for, and each group is packed by itself: all its
    windows but one are filled to the last token.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    groups = max(1, text_bytes(docs) // GROUP_BYTES)

    def pack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = rows.column("ids").to_pylist()
        lengths = np.array([len(x) // 4 for x in ids])
        row, start, length, place, offset = np.array(assign(lengths, window), np.int64).T
        return pa.table({
            "doc_id": rows.column("doc_id").take(row), "start": start, "length": length,
            "ids": pa.array([ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row, start, length)], pa.binary()),
            "doc_tokens": lengths[row], "sequence_id": rows.column("group")[0].as_py() * 2**32 + place,
            "offset": offset,
        })

    tokens = tokenize(docs, path).withColumn("group", F.pmod(F.xxhash64("doc_id", "ids"), F.lit(groups)))
    return tokens.groupBy("group").applyInArrow(
        pack_group,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

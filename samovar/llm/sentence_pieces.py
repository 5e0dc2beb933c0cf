"""SentencePiece encoding by suffix-array matching, and decoding, for BPE models with byte fallback."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Segments whose ids a Python worker keeps, in each of two tables.
MAX_SEGMENTS = 120_000
# Characters indexed at once.
INDEX_CHARS = 400_000


class PieceModel:
    """The pieces of a model file and the order in which they are merged.

    Text is encoded by segments: a run of spaces and the word after it, or one
    character that is in no longer piece.  No piece reaches across their
    borders, so a text's ids are those of its segments, and each distinct
    segment is encoded once.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.unknown = size
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.byte_ids, *(i for i in range(size) if model.is_control(i) or model.is_unknown(i))}
        self.ids = {model.id_to_piece(i): i for i in range(size) if i not in special}
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        longer = [p for p in self.ids if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            raise ValueError("a piece reaches across words")
        self.longest = max(map(len, longer), default=1)
        self.length = np.ones(size + 1, np.int64)
        self.length[list(self.ids.values())] = [len(p) for p in self.ids]
        lone = "".join(c for c in "\n\t" if not any(c in p for p in longer))
        self.segment = re.compile(f"[{lone}]|{SPACE}*[^{SPACE}{lone}]+|{SPACE}+" if lone else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._order_merges(sorted(longer, key=lambda p: -model.get_score(self.ids[p])))
        chars = sorted({c for p in self.ids for c in p})
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        names = list(self.ids)
        keys = np.zeros((len(names), self.longest), ">u2")
        for row, piece in zip(keys, names):
            row[:len(piece)] = self.codes[[ord(c) for c in piece]]
        self.piece_ids = np.array([self.ids[p] for p in names])
        self.first_key = self._as_keys(keys.copy())
        keys[np.arange(self.longest) >= self.length[self.piece_ids][:, None]] = 0xFFFF
        self.last_key = self._as_keys(keys)
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _as_keys(self, codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(codes).view(f"S{2 * self.longest}").ravel()

    def _order_merges(self, longer: list[str]) -> None:
        """Tables of which pairs merge, when, and of the last merge that makes each piece."""
        size = self.unknown + 1
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = {}
        for rank, piece in enumerate(longer):
            self.rank[self.ids[piece]] = rank
            for cut in range(1, len(piece)):
                if piece[:cut] in self.ids and piece[cut:] in self.ids:
                    pairs[self.ids[piece[:cut]] * size + self.ids[piece[cut:]]] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        # Parts are shorter than the whole, so pieces are taken by length.
        for n in range(2, self.longest + 1):
            options = [(self.ids[p], self.ids[p[:c]], self.ids[p[c:]]) for p in longer if len(p) == n
                       for c in range(1, n) if p[:c] in self.ids and p[c:] in self.ids]
            if options:
                whole, left, right = np.array(options).T
                sound = self.side_by_side(left, right, self.rank[whole])
                self.left[whole[sound]], self.right[whole[sound]] = left[sound], right[sound]
        made = np.zeros(size, bool)
        made[[self.ids[p] for p in longer]] = True
        # Pieces that merging never makes.
        self.dead = made & (self.left == np.arange(size))

    def side_by_side(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves these two pieces next to each other.

        Takes back the merges that made them, latest first.  The pair is sound
        unless a merge across the border was due before one of those; of equal
        merges the leftmost comes first.
        """
        size = self.unknown + 1
        sound = np.ones(len(left), bool)
        at = np.arange(len(left))
        limit = np.full(len(left), 2**62) if limit is None else limit
        while len(at):
            key = left * size + right
            found = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[found] == key) & (self.pair_ranks[found] < limit)
            sound[at[crossed]] = False
            in_left = self.rank[left] > self.rank[right]
            limit = np.where(in_left, self.rank[left], self.rank[right] + 1)
            going = ~crossed & (np.maximum(self.rank[left], self.rank[right]) >= 0)
            left, right = np.where(in_left, self.right[left], left), np.where(in_left, right, self.left[right])
            at, left, right, limit = at[going], left[going], right[going], limit[going]
        return sound

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every occurrence of every piece, from a suffix array of the text."""
        padded = np.concatenate((text, np.zeros(self.longest, np.uint16))).astype(">u2")
        windows = self._as_keys(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(text)])
        suffixes = np.argsort(windows)
        ordered = windows[suffixes]
        low = np.searchsorted(ordered, self.first_key)
        count = np.maximum(np.searchsorted(ordered, self.last_key, "right") - low, 0)
        count[self.dead[self.piece_ids]] = 0
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return suffixes[at], np.repeat(self.piece_ids, count)

    def _encode_segments(self, segments: list[str]) -> None:
        """Index new segments as one text, and relax its edges from left to right.

        Every prefix of a segment has one encoding.  Its last piece is the one
        edge that ends there and stands soundly next to the last piece of the
        prefix before it.
        """
        raw = np.frombuffer("\0".join([*segments, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(s) for s in segments])
        starts = np.cumsum(lengths + 1) - lengths - 1
        text = self.codes[raw]
        text[starts + lengths] = 0
        begin, piece = self._edges(text)
        lone = np.flatnonzero(text == 0)
        lone = lone[np.isin(lone, starts + lengths, invert=True)]
        begin, piece = np.concatenate((begin, lone)), np.concatenate((piece, np.full(len(lone), self.unknown)))
        end = begin + self.length[piece]
        origin = np.repeat(starts, lengths + 1)
        order = np.argsort(end - origin[begin], kind="stable")
        begin, piece, end = begin[order], piece[order], end[order]
        depth = end - origin[begin]
        last = np.full(len(text) + 1, -1)
        for a, b in zip(cuts := np.searchsorted(depth, np.arange(1, lengths.max() + 2)), cuts[1:]):
            first = begin[a:b] == origin[begin[a:b]]
            sound = first.copy()
            inner = np.flatnonzero(~first)
            sound[inner] = self.side_by_side(last[begin[a:b][inner] - 1], piece[a:b][inner])
            last[end[a:b][sound] - 1] = piece[a:b][sound]
        # Follow the last pieces back from every segment's end.
        at, who, steps = starts + lengths, np.arange(len(segments)), []
        while len(at):
            token = last[at - 1]
            steps.append((who, token, at - 1))
            at = at - self.length[token]
            going = at > starts[who]
            at, who = at[going], who[going]
        who, token, place = (np.concatenate(x) for x in zip(*steps))
        order = np.lexsort((place, who))
        token, place = token[order].astype("<u4"), place[order]
        cuts = np.searchsorted(who[order], np.arange(len(segments) + 1)) * 4
        packed = token.tobytes()
        strange = set(who[order][token == self.unknown].tolist())
        for i, (segment, a, b) in enumerate(zip(segments, cuts.tolist(), cuts[1:].tolist())):
            if i in strange:
                ids = []
                for t, p in zip(token[a // 4:b // 4].tolist(), place[a // 4:b // 4].tolist()):
                    ids += [t] if t != self.unknown else [self.byte_ids[x] for x in chr(raw[p]).encode()]
                self.known[segment] = np.array(ids, "<u4").tobytes()
            else:
                self.known[segment] = packed[a:b]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit bytes."""
        split = [self.segment.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > MAX_SEGMENTS:
            self.known, self.old = {}, self.known
        new, chars = [], 0
        for segment in {s for segments in split for s in segments if s not in self.known}:
            if segment in self.old:
                self.known[segment] = self.old[segment]
                continue
            new.append(segment)
            chars += len(segment)
            if chars > INDEX_CHARS:
                self._encode_segments(new)
                new, chars = [], 0
        if new:
            self._encode_segments(new)
        known = self.known
        return [b"".join([known[s] for s in segments]) for segments in split]

    def decode(self, ids: bytes) -> str:
        """The text of some ids; the space that encoding put in front goes."""
        table = self.bytes
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()])[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """A worker's model, loaded once."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: doc_id, ids (little-endian unsigned 32-bit
    bytes), n_pieces and same_text (decoding gives the text back).  Null and
    empty texts have no ids.  Repeated rows stay; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = model.encode(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([model.decode(x) == t for x, t in zip(ids, texts)]),
                ], names=["doc_id", "ids", "n_pieces", "same_text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, n_pieces long, same_text boolean")

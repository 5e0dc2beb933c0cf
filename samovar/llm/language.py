"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.llm.text_arrays import text_runs

UNKNOWN = "und"
# Documents per language that the statistics are learned from, picked by a hash of their ids.
TRAINING_DOCS = 2_000
ORDER = 3
# Contexts kept in the tree, most frequent first.
MAX_CONTEXTS = 6_000


@dataclass
class ByteModels:
    """Frozen statistics of all languages, as tables of code lengths.

    ``symbols`` folds bytes to codes (0: document start and bytes never seen),
    ``context`` maps the last three codes to the longest context in the tree,
    and ``bits[language]`` has the code length of each code in each context.
    """

    languages: list[str]
    symbols: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's model needs for each document: (documents, languages)."""
        data, offsets = letters(data, offsets)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return out
        at = _indexes(self.symbols[data], offsets[full], int(self.symbols.max()) + 1, self.context)
        for i, table in enumerate(self.bits):
            out[full, i] = np.add.reduceat(table.take(at), offsets[full], dtype=np.float64)
        return out


def _previous(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The codes one, two and three places back, 0 beyond a document's start."""
    out = []
    for back in range(1, ORDER + 1):
        prev = np.zeros_like(codes)
        prev[back:] = codes[:-back]
        for k in range(back):
            at = starts + k
            prev[at[at < len(prev)]] = 0
        out.append(prev)
    return out


def _indexes(codes: np.ndarray, starts: np.ndarray, size: int, context: np.ndarray) -> np.ndarray:
    one, two, three = _previous(codes, starts)
    return context.take((three * size + two) * size + one) * size + codes


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's letters and non-ASCII bytes, A-Z lower-cased, with one space for all that stands between.

    Digits, signs and layout say little about the language and would drown it out.
    """
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    folded = table[data]
    keep = folded != 32
    keep[1:] |= keep[:-1]
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def count_windows(docs: DataFrame, language: str = "lang") -> DataFrame:
    """How often each language has each run of four bytes: lang, window, n.

    Zero bytes stand before a document's start.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for first, end, data, offsets in text_runs(batch.column(1)):
                data, offsets = letters(data, offsets)
                full = np.flatnonzero(np.diff(offsets))
                if not len(full):
                    continue
                codes = data.astype(np.int64)
                one, two, three = _previous(codes, offsets[full])
                window = ((three * 256 + two) * 256 + one) * 256 + codes
                row_lang = np.repeat(langs[first:end], np.diff(offsets))
                for lang in set(langs[first:end]):
                    found, n = np.unique(window[row_lang == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)],
                        names=["lang", "window", "n"])

    return docs.select(language, "text").mapInArrow(count, "lang string, window long, n long").groupBy(
        "lang", "window").agg(F.sum("n").alias("n"))


def build_models(languages: np.ndarray, windows: np.ndarray, counts: np.ndarray) -> ByteModels:
    """Context trees of all languages from their counts of four-byte windows.

    A seen byte costs -log2(count / (total + distinct)) in its context.  An
    unseen one costs an escape, distinct / (total + distinct), and then its
    code length in the next shorter context; below the empty context all 256
    bytes are equally likely.
    """
    names = sorted(set(languages))
    parts = [(windows >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(parts[3])
    symbols = np.zeros(256, np.int64)
    symbols[seen[seen > 0]] = np.arange(1, (seen > 0).sum() + 1)
    size = int(symbols.max()) + 1
    three, two, one, code = (symbols[p] for p in parts)
    which = np.searchsorted(names, languages)
    # keys[k]: the last k codes as one number
    keys = [np.zeros_like(one), one, two * size + one, (three * size + two) * size + one]
    context = np.zeros(size, np.int64)[:1]
    bits = np.full((len(names), 1, size), 8.0)
    total_kept = 0
    for order in range(ORDER + 1):
        found, inverse = np.unique(keys[order], return_inverse=True)
        weight = np.bincount(inverse, counts)
        # Half of the room left goes to longer contexts, so many languages can't fill it with short ones.
        room = max(1, (MAX_CONTEXTS - total_kept) // (1 if order == ORDER else 2))
        keep = np.sort(np.argsort(-weight, kind="stable")[:room])
        slot = np.full(len(found), -1)
        slot[keep] = np.arange(len(keep))
        row = slot[inverse]
        n = np.zeros((len(names), len(keep), size))
        used = row >= 0
        np.add.at(n, (which[used], row[used], code[used]), counts[used])
        shorter = found[keep] % size ** max(0, order - 1)
        base = bits[:, context[shorter]] if order else np.full((len(names), len(keep), size), 8.0)
        total, distinct = n.sum(2, keepdims=True), (n > 0).sum(2, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            new = np.where(n > 0, -np.log2(n / (total + distinct)), base - np.log2(distinct / (total + distinct)))
        new = np.where(total > 0, new, base)
        # Contexts absent at this order fall back to their shorter ones.
        wider = np.tile(context, size) if order else np.zeros(1, np.int64)
        offset = bits.shape[1] if order else 0
        bits = np.concatenate((bits, new), 1) if order else new
        wider[found[keep]] = offset + np.arange(len(keep))
        context = wider
        total_kept += len(keep)
    return ByteModels(names, symbols, context.astype(np.int32), bits.reshape(len(names), -1).astype(np.float32))


def learn_languages(labelled: DataFrame) -> ByteModels | None:
    """Learn byte statistics from rows with text and a language; None if there are none.

    At most about TRAINING_DOCS documents of each language are read, spread by a hash of their ids.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_DOCS / n))])
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    counts = count_windows(rows.where(place < share[F.col("lang")])).toArrow()
    if not counts.num_rows:
        return None
    return build_models(np.array(counts["lang"].to_pylist()), counts["window"].to_numpy(), counts["n"].to_numpy())


def _predict(keyed: DataFrame, models: ByteModels | None, with_text: bool = False) -> DataFrame:
    """``key`` (any column, passed through), lang_pred and score of every ``text``; ``with_text`` keeps identified texts."""
    rows = keyed.select("key", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    kept = ["key", "text"] if with_text else ["key"]
    if models is None:
        return rows.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = keyed.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, end, data, offsets in text_runs(batch.column("text")):
                part = batch.slice(first, end - first)
                bits = models.code_lengths(data, offsets)
                empty = part.column("text").is_null().to_numpy(zero_copy_only=False)
                score = 1 / np.exp2(bits.min(1)[:, None] - bits).sum(1)
                yield pa.RecordBatch.from_arrays([
                    *[part.column(c) for c in kept],
                    pa.array(names[np.where(empty, -1, bits.argmin(1))], pa.string()),
                    pa.array(np.where(empty, 0.0, score))], names=[*kept, "lang_pred", "score"])

    key = keyed.schema["key"].dataType.simpleString()
    return rows.mapInArrow(predict, f"key {key}, {'text string, ' if with_text else ''}lang_pred string, score double")


def identify(docs: DataFrame, models: ByteModels | None) -> DataFrame:
    """Predict each document's language from its whole text.

    Returns doc_id, lang_pred and score for each row.  The prediction is the
    language whose model gives the text its shortest code; the score is that
    language's probability among all learned ones, taken as equally likely
    beforehand.  Texts that are null or have no letter, and all texts when
    nothing was learned, get ``und`` with score 0.  Repeated rows stay; other
    columns are ignored.
    """
    return _predict(docs.select(F.col("doc_id").cast("long").alias("key"), "text"), models).withColumnRenamed("key", "doc_id")


def keep_identified(docs: DataFrame, models: ByteModels | None) -> DataFrame:
    """The documents that are text in some language, with ``lang`` set to the predicted one.

    Null and empty texts and those without a letter go.  When nothing was learned, ``lang`` stays
    as it is.  So do all other columns.
    """
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = _predict(docs.select(others.alias("key"), "text"), models, with_text=True).where(F.col("lang_pred") != UNKNOWN)
    own = {"lang": F.col("lang_pred").alias("lang"), "text": F.col("text")}
    return found.select(*[own.get(c, F.col(f"key.`{c}`")) for c in docs.columns])

"""Find phrases that recur, by set-oriented mining of stored word occurrences.

The occurrences of all phrases of one length form a relation sorted by piece
and position.  Merging it with itself at adjacent positions gives the
occurrences of phrases one word longer; these are counted in groups, and only
occurrences of frequent groups are stored and extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samovar.llm.text_arrays import run_bounds, text_runs
from samovar.sources.files import fresh_folder

# The relation is kept in chunks of whole documents of about this much text, one row per chunk.
CHUNK_BYTES = 12 << 20
MIN_COUNT = 10
# Exact products of counts: a phrase may occur up to 10^15 times.
EXACT = "decimal(15,0)"
SCORE_UNIT = 1_000_000
# The ranking of a language is first cut to its length in this many parts, so no task sorts a whole language.
RANK_PARTS = 64

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[list(b" \t")] = False
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32

RELATION = "chunk long, places binary, codes binary, words binary"


def _packed(values: np.ndarray) -> bytes:
    """32-bit numbers as compressed bytes, all lowest bytes first, which are the ones that vary."""
    planes = np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = 4 * int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of word occurrences, with the distinct (lang, word) pairs that their codes stand for.

    Places rise by one from word to word inside a piece and by two between pieces.
    """
    chunk = count(TaskContext.get().partitionId() << 33)
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        lang_of = langs.indices.to_numpy()
        for first, end, data, offsets in text_runs(batch.column("text"), CHUNK_BYTES):
            inside = _IN_WORD[data]
            starts, ends = run_bounds(inside, offsets)
            if not len(starts):
                continue
            document = np.searchsorted(offsets, starts, "right") - 1
            piece = np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts) + document
            places = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
            bounds = np.concatenate(([0], np.cumsum(ends - starts)))
            words = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(bounds), pa.py_buffer(_FOLDED[data[inside]])).dictionary_encode()
            size = len(words.dictionary)
            pairs = pa.array(words.indices.to_numpy() + lang_of[first:end][document].astype(np.int64) * size)
            pairs = pairs.dictionary_encode()
            codes, distinct = pairs.indices.to_numpy(), pairs.dictionary.to_numpy()
            found = pa.StructArray.from_arrays(
                [langs.dictionary.take(pa.array(distinct // size)),
                 words.dictionary.take(pa.array(distinct % size)).cast(pa.string()),
                 pa.array(np.bincount(codes))], ["lang", "word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(chunk)]), pa.array([_packed(np.diff(places, prepend=0))]), pa.array([_packed(codes)]),
                 pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)],
                ["chunk", "places", "codes", "found"])


def _keep_frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the words whose codes and ids come along as ``kept``."""
    for batch in batches:
        for row in range(batch.num_rows):
            kept = batch.column("kept")[row].values
            code, word = kept.field("code").to_numpy(), kept.field("word_id").to_numpy()
            codes = _unpacked(batch.column("codes")[row].as_py())
            places = np.cumsum(_unpacked(batch.column("places")[row].as_py()), dtype=np.int64)
            new = np.full(int(codes.max()) + 1, -1)
            new[code] = np.arange(len(code))
            codes = new[codes]
            yield _relation(batch.column("chunk")[row].as_py(), places[codes >= 0], codes[codes >= 0], word[None])


def _relation(chunk: int, places: np.ndarray, codes: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """One stored chunk; ``words`` has a column of word ids for each code."""
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk]), pa.array([_packed(np.diff(places, prepend=0))]), pa.array([_packed(codes)]),
         pa.array([words.astype("<i8").tobytes()], pa.binary())], ["chunk", "places", "codes", "words"])


def _extended(batch: pa.RecordBatch, row: int, length: int):
    """Merge a chunk's phrases of ``length`` words with those that start one place later.

    Returns the places of the longer phrases, their codes, and word ids and
    counts by code.  Codes follow from the stored chunk alone.
    """
    places = np.cumsum(_unpacked(batch.column("places")[row].as_py()), dtype=np.int64)
    codes = _unpacked(batch.column("codes")[row].as_py()).astype(np.int64)
    words = np.frombuffer(batch.column("words")[row].as_py(), "<i8").reshape(length, -1)
    # Both sides are sorted and have a place once, so a partner can only be the next occurrence.
    met = np.flatnonzero(np.diff(places) == 1)
    pairs, codes, n = np.unique(
        codes[met] * words.shape[1] + codes[met + 1], return_inverse=True, return_counts=True)
    first, second = np.divmod(pairs, max(1, words.shape[1]))
    return places[met], codes, np.vstack([words[:, first], words[-1:, second]]), n


def _count_longer(length: int):
    """Rows (chunk, code, word ids, n): each chunk's phrases of ``length`` + 1 words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, words, n = _extended(batch, row, length)
                chunk = np.full(len(n), batch.column("chunk")[row].as_py())
                table = pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (chunk, np.arange(len(n)), *words, n)],
                    ["chunk", "code", *_word_columns(length + 1), "n"])
                for at in range(0, table.num_rows, 50_000):
                    yield table.slice(at, 50_000)

    return run


def _keep_longer(length: int):
    """Occurrences of the phrases of ``length`` + 1 words whose codes come along as ``kept``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                places, codes, words, n = _extended(batch, row, length)
                kept = np.sort(batch.column("kept")[row].values.to_numpy())
                new = np.full(len(n), -1)
                new[kept] = np.arange(len(kept))
                codes = new[codes]
                yield _relation(
                    batch.column("chunk")[row].as_py(), places[codes >= 0], codes[codes >= 0], words[:, kept])

    return run


def _word_columns(length: int) -> list[str]:
    return [f"word{i}" for i in range(1, length + 1)]


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words that occurs at least ``min_count`` times in a language.

    Texts are lower-cased (A-Z only) and cut into pieces at .,;:!? and line
    breaks, and pieces into words at spaces and tabs; phrases never cross
    pieces.  A null text is empty and a null lang is ``und``.  Repeated rows
    count each, and other columns are ignored.

    Returns (lang, words, n) for the phrases and (lang, n) with all word
    occurrences of each language.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "phrases")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    occurrences = stored("all_words", docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text")).mapInArrow(
        _word_occurrences,
        "chunk long, places binary, codes binary, found array<struct<lang: string, word: string, n: long>>"))
    found = occurrences.select("chunk", F.posexplode("found").alias("code", "w")).select("chunk", "code", "w.*")
    counts = stored("word_counts", found.groupBy("lang", "word").agg(F.sum("n").alias("n")))
    words = stored("words", counts.where(F.col("n") >= min_count).withColumn(
        "word_id", F.monotonically_increasing_id()))
    kept = found.drop("n").join(words, ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("code", "word_id")).alias("kept"))
    relation = stored("relation_1", occurrences.drop("found").join(kept, "chunk").mapInArrow(
        _keep_frequent_words, RELATION))

    phrases = [words.select("lang", F.array("word").alias("words"), "n")]
    for length in range(1, max_words):
        ids = _word_columns(length + 1)
        longer = relation.mapInArrow(_count_longer(length), f"chunk long, code long, {' long, '.join(ids)} long, n long")
        if length + 1 == max_words:
            frequent = stored(f"frequent_{length + 1}", longer.groupBy(*ids).agg(F.sum("n").alias("n")).where(
                F.col("n") >= min_count))
        else:
            # One sort by phrase gives the counts and keeps the occurrences of frequent groups.
            # A phrase has a row a chunk here, so common ones stay small.
            met = stored(f"frequent_{length + 1}", longer.withColumn(
                "total", F.sum("n").over(Window.partitionBy(*ids))).where(F.col("total") >= min_count).drop("n"))
            frequent = met.groupBy(*ids).agg(F.first("total").alias("n"))
            kept = met.groupBy("chunk").agg(F.collect_list("code").alias("kept"))
            relation = stored(f"relation_{length + 1}", relation.join(kept, "chunk").mapInArrow(
                _keep_longer(length), RELATION))
        named = frequent
        for i, column in enumerate(ids):
            spelled = words.select(F.col("word_id").alias(column), F.col("word").alias(f"w{i}"), *["lang"] * (not i))
            named = named.join(spelled, column)
        phrases.append(named.select("lang", F.array(*[f"w{i}" for i in range(length + 1)]).alias("words"), "n"))
    found = phrases[0]
    for more in phrases[1:]:
        found = found.unionByName(more)
    return stored("phrases", found), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def _text(words) -> F.Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase that occurs a times is cut into two parts that occur l and r times;
    its score is floor(10^6 * a * a / (l * r)) at the cut where that is lowest,
    the first such cut if several are equal.  A phrase that lies in a longer one
    which occurs at least half as often is left out.  See ``frequent_phrases``
    for words, pieces, nulls and repeated rows; an empty table gives no rows.

    Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    found, totals = frequent_phrases(docs, max_words, min_count)
    counts = found.select("lang", _text("words").alias("part"), F.col("n").alias("part_n"))
    phrases = found.where(F.size("words") > 1).select(
        "lang", "words", _text("words").alias("phrase"), F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    for name, part in (("l", F.slice("words", F.lit(1), F.col("cut"))),
                       ("r", F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")))):
        cuts = cuts.withColumn("part", _text(part)).join(counts, ["lang", "part"]).drop("part").withColumnRenamed(
            "part_n", name)
    a, l, r = (F.col(c).cast(EXACT) for c in "alr")
    cuts = cuts.withColumn("above", a * a * F.lit(SCORE_UNIT).cast("decimal(7,0)")).withColumn("below", l * r)
    scored = cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*")

    inner = phrases.where(F.size("words") > 2).select("lang", "a", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("size")).select("lang", "a", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
            lambda at: _text(F.slice("words", at, F.col("size"))))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = scored.join(longest, ["lang", "phrase"], "left").where(
        "around is null or 2 * around < a").drop("around", "cut")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for by in (["lang", "part"], ["lang"]):
        alone = alone.withColumn("part", part).withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return alone.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

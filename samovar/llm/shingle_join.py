"""Exact Jaccard join of documents on word shingles, by pivots in the metric space of sets.

The Jaccard distance obeys the triangle inequality, which is used twice.

Regions.  The first pivots are sets of one shingle each.  A document is within
distance 1 only of those whose shingle it holds, and two documents within the
radius must share one of their rarest ones.  So each document is copied to the
regions of just enough of its rarest shingles, and most, whose rarest shingles are
theirs alone, to none.

Windows.  Every region then takes one of its documents as pivot.  Documents
within the radius of it are linked through it and need not meet each other.
Only those farther away are compared again, with each other and with linked
ones whose distance to the pivot differs from theirs by no more than the radius;
each of them becomes a pivot in turn.  A large group of near copies thus costs one comparison per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.llm.bloom import drop_rows
from samovar.llm.columns import text_bytes
from samovar.llm.graph import components
from samovar.llm.text_arrays import hash_runs, mix, run_bounds, text_runs
from samovar.sources.files import materialize

WORDS = 5
# Similarity from which documents link: 80 %.
PERCENT = 80
RADIUS = 1 - PERCENT / 100
# Text whose shingles are counted in one group.
GROUP_BYTES = 8 << 20
# Documents compared in one task: far ones x members of their region.
FAR_BLOCK, MEMBER_BLOCK = 1_000, 4_000
HASH_BYTES = 6

_LOW = np.uint64((1 << 8 * HASH_BYTES) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, one after the other, and their numbers.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer than WORDS words is one shingle; one without words has none.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    starts, ends = run_bounds(~space[data], offsets)
    words = hash_runs(fold[data], starts, ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)

    def joined(first: np.ndarray, n: int) -> np.ndarray:
        out = np.full(len(first), n, np.uint64)
        for i in range(n):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[first + i])
        return out

    in_doc = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    long = joined(np.flatnonzero(in_doc + WORDS <= np.repeat(counts, counts)), WORDS)
    ends = np.cumsum(np.maximum(counts - WORDS + 1, 0))
    sets = [np.unique(long[a:b]) for a, b in zip(np.concatenate(([0], ends[:-1])), ends)]
    for n in range(1, WORDS):
        short = np.flatnonzero(counts == n)
        for doc, value in zip(short, joined(bounds[short], n)):
            sets[doc] = np.array([value])
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def _pack(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :HASH_BYTES] = raw
    return out.view(np.uint64).ravel()


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _deal(docs: DataFrame, groups: int) -> DataFrame:
    """Shingle hashes of blocks of documents, dealt to groups by hash.

    A block's documents travel as one more row; ``block`` and places in it are the same
    whenever a task runs again, as long as ``docs`` is read from storage.
    """
    names = ["part", "block", "place", "hashes", "doc_id", "size", "set_id"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id")
            for first, end, data, offsets in text_runs(batch.column("text")):
                hashes, sizes = shingle_sets(data, offsets)
                place = np.repeat(np.arange(end - first, dtype=np.uint16), sizes)
                full = np.flatnonzero(sizes)
                digest = np.zeros((end - first, 2), np.uint64)
                for i in range(2):
                    if len(full):
                        digest[full, i] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), (np.cumsum(sizes) - sizes)[full])
                part = ((hashes >> np.uint64(16)) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(groups + 1))
                rows = [(p, order[a:b]) for p, a, b in zip(range(groups), cuts[:-1], cuts[1:]) if b > a]
                about = [None] * len(rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array([p for p, _ in rows] + [block % groups], pa.int64()),
                    pa.array([block] * (len(rows) + 1), pa.int64()),
                    pa.array([place[o].tobytes() for _, o in rows] + [b""], pa.binary()),
                    pa.array([_pack(hashes[o]) for _, o in rows] + [b""], pa.binary()),
                    pa.array(about + [ids.slice(first, end - first).to_pylist()], pa.list_(pa.int64())),
                    pa.array(about + [sizes.tolist()], pa.list_(pa.int64())),
                    pa.array(about + [[d.tobytes() for d in digest]], pa.list_(pa.binary())),
                ], names=names)
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        deal, "part long, block long, place binary, hashes binary, "
              "doc_id array<long>, size array<long>, set_id array<binary>")


def _keep_shared(rows: pa.Table) -> pa.Table:
    """Of one group's shingles, those that several documents hold, with the order of their frequency."""
    hashes, place = _unpack(rows.column("hashes")), _numbers(rows.column("place"), np.uint16)
    counts = np.array([len(x) // 2 for x in rows.column("place").to_pylist()])
    _, inverse, found = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = found[inverse] > 1
    # Eight steps for each doubling: one byte orders all frequencies alike everywhere.
    rank = (8 * np.log2(found)).astype(np.uint8)[inverse]
    ends = np.cumsum(counts)
    part = np.uint64(rows.column("part")[0].as_py() & 0xFFFF) << np.uint64(48)
    out = []
    for a, b in zip(ends - counts, ends):
        keep = shared[a:b]
        out.append((place[a:b][keep].tobytes(), (hashes[a:b][keep] | part).tobytes(), rank[a:b][keep].tobytes()))
    for i, name in enumerate(("place", "hashes", "rank")):
        column = pa.array([x[i] for x in out], pa.binary())
        rows = rows.set_column(rows.column_names.index(name), name, column) if name in rows.column_names else rows.append_column(name, column)
    return rows.select(["block", "place", "hashes", "rank", "doc_id", "size", "set_id"])


def _gather(rows: pa.Table) -> pa.Table:
    """One row per document of a block, with its shared shingles if it may have a partner."""
    place, rank = _numbers(rows.column("place"), np.uint16), _numbers(rows.column("rank"), np.uint8)
    hashes = _numbers(rows.column("hashes"), np.uint64)
    about = next(r for r in rows.select(["doc_id", "size", "set_id"]).to_pylist() if r["size"] is not None)
    order = np.lexsort((hashes, rank, place))
    hashes = hashes[order].view(np.int64)
    cuts = np.searchsorted(place[order], np.arange(len(about["size"]) + 1))
    rare, shared, met = [], [], set()
    for size, name, a, b in zip(about["size"], about["set_id"], cuts[:-1], cuts[1:]):
        # Partners share one of the size // 5 + 1 rarest shingles; those held by no one else come first.
        n = size - -(-size * PERCENT // 100) + 1 - (size - (b - a)) if size else 0
        several = n > 0 and name not in met
        met.add(name)
        rare.append(hashes[a:a + n] if several else None)
        shared.append(hashes[a:b] if several else None)
    numbers = pa.list_(pa.int64())
    return pa.table({
        "doc_id": pa.array(about["doc_id"], pa.int64()), "n_shingles": pa.array(about["size"], pa.int64()),
        "set_id": pa.array(about["set_id"], pa.binary()), "rare": pa.array(rare, numbers), "shared": pa.array(shared, numbers)})


def _compare(rows: pa.Table) -> pa.Table:
    """Links from far documents of a region to its members, one for each set of members already connected."""
    names, far = rows.column("set_id").to_pylist(), rows.column("far").to_numpy()
    size, connected = rows.column("n_shingles").to_numpy(), rows.column("linked").to_numpy()
    lists = rows.column("shared").combine_chunks()
    _, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    # Documents linked to the region's pivot are connected from the start.
    group = np.where(connected, -1, np.arange(len(names)))
    held = np.zeros(token.max() + 1, np.int64)
    links = []
    for y in np.flatnonzero(far):
        own = token[starts[y]:starts[y] + lengths[y]]
        held[own] = 1
        common = np.add.reduceat(held[token], starts)
        held[own] = 0
        near = np.flatnonzero((100 * common >= PERCENT * (size + size[y] - common)) & (group != group[y]))
        for g, x in zip(*np.unique(group[near], return_index=True)):
            links.append((names[y], names[near[x]]))
            group[group == g] = group[y]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _region_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between set_ids that connect just what links within the radius connect.

    ``sets`` has set_id, n_shingles, rare and shared, one row per set.
    """
    # One shuffle by token serves both the choice of pivots and their regions.
    tokens = sets.select("set_id", F.explode("rare").alias("token")).repartition("token")
    pivots = tokens.groupBy("token").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")).where("pivot <> last")
    regions = tokens.join(pivots.drop("last"), "token").select("pivot", "set_id").where("pivot <> set_id").distinct()
    centre = sets.select(F.col("set_id").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("shared").alias("pivot_shared"))
    common = F.size(F.array_intersect("shared", "pivot_shared"))
    members = materialize(
        regions.join(sets.select("set_id", "n_shingles", "shared"), "set_id").join(centre, "pivot")
        .select("pivot", "set_id", "n_shingles", "pivot_size", common.alias("common"))
        .withColumn("union", F.col("n_shingles") + F.col("pivot_size") - F.col("common"))
        .select("pivot", "set_id", (F.col("common") * 100 >= F.col("union") * PERCENT).alias("linked"),
                (1 - F.col("common") / F.col("union")).alias("distance")))
    direct = members.where("linked").select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))

    far = members.where(~F.col("linked")).groupBy("pivot").agg(
        F.min("distance").alias("nearest"), F.count(F.lit(1)).alias("n_far"))
    # A linked document can only be within the radius of a far one inside this window.
    again = members.join(far, "pivot").where(
        ~F.col("linked") | (F.col("distance") >= F.col("nearest") - RADIUS - 1e-9))
    sized = again.join(again.groupBy("pivot").agg(F.count(F.lit(1)).alias("n_all")), "pivot").where("n_all > 1")
    rows, columns = F.ceil(F.col("n_far") / FAR_BLOCK), F.ceil(F.col("n_all") / MEMBER_BLOCK)
    own_row, own_column = F.pmod(F.xxhash64("set_id"), rows), F.pmod(F.xxhash64("set_id", F.lit(1)), columns)
    each = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    as_far = sized.where(~F.col("linked")).select(
        "pivot", "set_id", "linked", own_row.alias("i"), F.explode(each(columns)).alias("j"), F.lit(True).alias("far"))
    as_member = sized.select(
        "pivot", "set_id", "linked", F.explode(each(rows)).alias("i"), own_column.alias("j"), F.lit(False).alias("far"))
    blocks = as_far.unionByName(as_member).groupBy("pivot", "i", "j", "set_id").agg(
        F.first("linked").alias("linked"), F.max("far").alias("far"))
    further = blocks.join(sets.select("set_id", "n_shingles", "shared"), "set_id").groupBy("pivot", "i", "j").applyInArrow(
        _compare, "a binary, b binary")
    return direct.unionByName(further)


def link_similar(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id that a chain of links reaches.  Null and empty texts and
    texts without words have no shingles and link with nothing.  Documents of
    equal sets take part as one.  Rows repeated under one doc_id are one document, a null doc_id
    makes no component of its own, and other columns are ignored.  ``docs`` must be read from storage.
    """
    groups = max(1, text_bytes(docs) // GROUP_BYTES)
    shared = _deal(docs, groups).groupBy("part").applyInArrow(
        _keep_shared, "block long, place binary, hashes binary, rank binary, "
                      "doc_id array<long>, size array<long>, set_id array<binary>")
    marked = materialize(shared.groupBy("block").applyInArrow(
        _gather, "doc_id long, n_shingles long, set_id binary, rare array<long>, shared array<long>"))
    sets = marked.where(F.col("rare").isNotNull()).dropDuplicates(["set_id"]).drop("doc_id")
    first = marked.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    links = _region_links(sets)
    for end in ("a", "b"):
        links = links.join(first.select(F.col("set_id").alias(end), F.col("first_id").alias(f"{end}_id")), end)
    found = components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    return (
        marked.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left")
        .join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))
    )


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The documents with one left of each group that ``link_similar`` finds: the one with the smallest doc_id.

    All columns stay, and so do rows without a doc_id.
    """
    copies = materialize(link_similar(docs).where("doc_id <> component_id").select("doc_id").distinct())
    return drop_rows(docs, copies, "doc_id")

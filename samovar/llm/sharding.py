"""Deal documents to shards of even size while keeping linked documents together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.llm.columns import whole_text
from samovar.sources.files import materialize

SHARDS = 16
# Propagation ends when a round moves less than this share of the linked bytes, or after ROUNDS.
LEAST_MOVED = 0.001
ROUNDS = 12
# Moves into a shard are let in by hash, this many groups of links and this many parts of each group at a time.
QUOTA_STEPS = 256
# A document above this share of a shard is placed by itself; so there are at most SHARDS / LARGE of them.
LARGE = 0.001
# Rows whose running total one task works out.
ROWS_PER_PART = 200_000


def _running(rows: DataFrame, value: Column, parts: int, by: list[str]) -> DataFrame:
    """Add ``before``: the total of ``value`` over all earlier rows of the same group.

    Rows are dealt to ``parts`` by hash; only the totals of these parts are
    summed up in one place.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))).withColumn("value", value)
    earlier = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*by, "part").agg(F.sum("value").alias("total")).select(
        *by, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*by, "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0))).join(
        offsets, [*by, "part"]).withColumn("before", F.col("inside") + F.col("offset")).drop(
        "part", "value", "inside", "offset")


def _within(rows: DataFrame, room: list[float]) -> DataFrame:
    """The rows (row, size, shard, home) that fit into the room of their shard, whole groups first."""
    steps = [F.pmod(F.xxhash64(c), F.lit(QUOTA_STEPS)).alias(c + "_step") for c in ("home", "row")]
    rows = rows.select("*", *steps)
    order = Window.partitionBy("shard").orderBy("home_step", "row_step")
    step = ["shard", "home_step", "row_step"]
    fits = rows.groupBy(*step).agg(F.sum("size").alias("total")).withColumn(
        "total", F.sum("total").over(order)).where(F.col("total") <= _at(room, F.col("shard"))).select(*step)
    return rows.join(fits, step, "left_semi").drop("home_step", "row_step")


def _at(values: list[float], shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), shard + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["load"] for r in rows.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(nodes: DataFrame, links: DataFrame, shards: int, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """Move linked documents to the shards that hold most of their neighbours.

    ``nodes`` has row, size and shard; ``links`` has row and key, and documents
    are neighbours if they share a key.  In each round every document looks at
    the bytes of its neighbours in each shard with room and asks to move where
    most are.  A shard lets in only what fits, so none grows above ``capacity``,
    and a group larger than a shard fills one after the other.

    Returns row, size, shard and home, the smallest key of a document.
    """
    nodes = materialize(nodes.join(links.groupBy("row").agg(F.min("key").alias("home")), "row").select(
        "row", "size", "home", "shard", F.lit(False).alias("moved")))
    linked = sum(_loads(nodes, shards))
    for _ in range(rounds):
        room = [max(0, capacity - load) for load in _loads(nodes, shards)]
        held = links.join(nodes.select("row", "size", "shard"), "row")
        in_shard = [F.sum(F.when(F.col("shard") == s, F.col("size")).otherwise(0)).alias(f"in{s}") for s in range(shards)]
        # Stored, so that a key of very many documents can be split when it is joined.
        weights = materialize(held.groupBy("key").agg(*in_shard))
        votes = links.join(weights, "key").groupBy("row").agg(
            F.array(*[F.sum(f"in{s}") for s in range(shards)]).alias("votes"))
        # Equal votes are settled by the group, so that all its documents choose alike.
        choices = F.array(*[F.when((F.lit(room[s]) > 0) | (F.col("shard") == s), F.struct(
            F.col("votes")[s].alias("bytes"), F.pmod(F.xxhash64("home") + s, F.lit(shards)).alias("turn"),
            F.lit(s).alias("shard"))) for s in range(shards)])
        wanted = nodes.join(votes, "row").select(
            "row", "size", "home", F.col("shard").alias("was"), F.array_max(choices)["shard"].alias("shard"))
        let_in = _within(wanted.where("shard <> was"), room).select("row", F.col("shard").alias("next"))
        nodes = materialize(nodes.join(let_in, "row", "left").select(
            "row", "size", "home", F.coalesce("next", "shard").alias("shard"), F.col("next").isNotNull().alias("moved")))
        moved = nodes.where("moved").agg(F.sum("size")).first()[0] or 0
        if moved <= LEAST_MOVED * linked:
            break
    return nodes.drop("moved")


def _place_large(rows: DataFrame, loads: list[int]) -> DataFrame:
    """Each of a few large documents, largest first, goes to the shard that is emptiest then; updates ``loads``."""
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    placed = []
    for row, size in sorted(map(tuple, rows.select("row", "size").collect()), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        loads[shard] = load + size
        placed.append((row, shard))
        heapq.heappush(heap, (loads[shard], shard))
    return rows.sparkSession.createDataFrame(placed, "row long, shard int")


def shard_documents(docs: DataFrame, shards: int = SHARDS, links: DataFrame | None = None) -> DataFrame:
    """Deal all documents to ``shards`` shards of nearly the same number of bytes.

    Documents with equal texts stay together where a shard's capacity allows it;
    ``links`` (doc_id, key) links documents that share a key instead.  A
    document's size is its text's UTF-8 bytes plus one, null texts being empty.
    Linked documents settle first by balanced label propagation; the others
    level the shards.  Repeated rows and rows with a null doc_id are placed
    each, other columns are ignored, and an empty table gives no rows.

    Returns doc_id, size, text_crc32, shard and slot, which counts from 0 in each shard.
    """
    text = whole_text()
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key")).withColumn("row", F.monotonically_increasing_id()).withColumn(
        "shard", F.pmod(F.xxhash64("row", "doc_id"), F.lit(shards)).cast("int")))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    capacity, parts = total / shards, max(1, n // ROWS_PER_PART)
    member = rows.select("row", "key") if links is None else rows.join(links, "doc_id").select("row", links["key"])
    shared = materialize(member.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    member = materialize(member.join(shared, "key"))

    settled = _within(propagate(rows.select("row", "size", "shard"), member, shards, capacity), [capacity] * shards)
    settled = materialize(settled.select("row", "size", "shard"))
    free = materialize(rows.drop("shard", "key").join(settled, "row", "left_anti"))
    loads = _loads(settled, shards)
    large = F.col("size") > LARGE * capacity
    placed = _place_large(free.where(large), loads)
    # The small ones stand in one long row that is cut where each shard is full.
    room = [max(0.0, capacity - load) for load in loads]
    scale = (free.where(~large).agg(F.sum("size")).first()[0] or 0) / (sum(room) or 1)
    cuts = [scale * sum(room[:s]) for s in range(1, shards)]
    middle = F.col("before") + F.col("size") / 2
    small = _running(free.where(~large), F.col("size"), parts, []).select(
        "row", sum((F.when(middle >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).alias("shard"))
    where = settled.select("row", "shard").unionByName(placed).unionByName(small)
    return _running(rows.drop("shard", "key").join(where, "row"), F.lit(1), parts, ["shard"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot"))

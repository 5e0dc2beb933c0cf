"""Near-duplicate vectors by NN-descent: neighbours of neighbours are likely neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from samovar.llm.graph import components
from samovar.sources.files import materialize

THRESHOLD = 0.98
# Cosines of the search are single precision and rounded to this many places.
PLACES = 6
# Cosines of the search that are this close to the threshold are taken again in double precision.
UNSURE = 1e-5
# Neighbours kept per vector.  A list full of links is enlarged to its whole component afterwards.
NEIGHBOURS = 8
# Random hyperplane cells that each round adds, and the vectors a cell holds on average.
CELLS = 8
CELL_SIZE = 48
# Vectors compared at once; larger groups are halved along random directions until they fit.
GROUP = 256
# Change of the vectors in small and in large components at which a round counts as having found nothing new.
SETTLED = 0.001
# Vectors compared with all others to audit the components: at least so many, and so many times the root of their number.
AUDITED = 2_000
AUDITED_ROOT = 4
# Share of the audited vectors with links whose component must hold all of them.
RECALL = 0.99
# Rows of a component compared in one task.
BLOCK = 1_024

_EDGE = "a long, b long, cosine double, joins boolean"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and unit vector of the rows that can link: labelled, finite and not zero."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
    return (
        vectors.select(F.col("vec_id").cast("long"), "label", numbers.alias("numbers"))
        .where("vec_id is not null and label is not null").withColumn("norm", norm)
        .where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
        .select("vec_id", "label", F.transform("numbers", lambda x: x / F.col("norm")).alias("unit"))
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, joins: bool) -> pa.Table:
    return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64), "cosine": cosine.astype(float),
                     "joins": np.full(len(a), joins)})


def _halved(units: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """Row numbers in parts of at most GROUP, cut at the medians of random directions, so that near rows mostly stay together."""
    directions = np.random.default_rng(seed)
    parts = [np.arange(len(units))]
    while parts:
        part = parts.pop()
        if len(part) <= GROUP:
            yield np.sort(part)
            continue
        along = units[part] @ directions.normal(size=units.shape[1]).astype(units.dtype)
        order = np.argsort(along, kind="stable")
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few of the pairs marked in a symmetric matrix, which still join all that the marked pairs join."""
    left = near.any(1)
    ends = [(np.empty(0, int), np.empty(0, int))]
    while left.any():
        reached = np.array([left.argmax()])
        left[reached] = False
        while len(reached):
            onward = near[reached] & left
            new = np.flatnonzero(onward.any(0))
            ends.append((reached[onward[:, new].argmax(0)], new))
            left[new] = False
            reached = new
    a, b = zip(*ends)
    return np.concatenate(a), np.concatenate(b)


def distinct_vectors(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per different vector of a label, and which one stands for each vec_id.

    The first table has vec_id (the smallest of the copies), label, unit and copies (how many
    there are), the second vec_id and first_id.  Copies are told by 128 bits of hash and combined before the shuffle.
    """
    keys = [F.xxhash64("label", "unit").alias("k1"), F.xxhash64(F.lit(1), "unit", "label").alias("k2")]
    marks = units.select("vec_id", *keys)
    first = materialize(marks.groupBy("k1", "k2").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    different = units.join(first.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    return materialize(different), marks.join(first, ["k1", "k2"]).select("vec_id", "first_id")


def _nearest_in_groups(members: DataFrame) -> DataFrame:
    """The nearest others of each vector among the members of its groups, if they are as near as its ``bound``.

    Marked with ``joins`` come the pairs that join what the links within a group join, however many nearer
    others their ends have, and those too close to the threshold to tell.
    ``members`` has bucket (what one task handles), group, vec_id, unit and bound.
    """
    def compare(rows: pa.Table) -> pa.Table:
        group, ids = rows.column("group").to_numpy(), rows.column("vec_id").to_numpy()
        units, bound = _matrix(rows.column("unit")), rows.column("bound").to_numpy()
        order = np.lexsort((ids, group))
        cuts = np.flatnonzero(np.concatenate(([True], group[order][1:] != group[order][:-1], [True])))
        found = [_edges(np.empty(0), np.empty(0), np.empty(0), False)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            whole = order[start:end]
            for part in _halved(units[whole], abs(int(group[whole[0]]))):
                mine = whole[part]
                if len(mine) < 2:
                    continue
                cosine = np.round((units[mine] @ units[mine].T).astype(float), PLACES)
                np.fill_diagonal(cosine, -2)
                k = min(NEIGHBOURS, len(mine) - 1)
                # Of equally near ones the smallest ids count, so that the lists of a crowd agree.
                top = np.argpartition(np.arange(len(mine)) * 1e-10 - cosine, k - 1, 1)[:, :k]
                near = np.take_along_axis(cosine, top, 1)
                row, place = np.nonzero(near >= bound[mine][:, None])
                found.append(_edges(ids[mine[row]], ids[mine[top[row, place]]], near[row, place], False))
                if cosine.max() >= THRESHOLD - UNSURE:
                    sure = cosine >= THRESHOLD + UNSURE
                    for a, b in (_forest(sure), np.nonzero(np.triu(~sure & (cosine >= THRESHOLD - UNSURE)))):
                        found.append(_edges(ids[mine[a]], ids[mine[b]], cosine[a, b], True))
        return pa.concat_tables(found)

    return members.groupBy("bucket").applyInArrow(compare, _EDGE)


def _best(edges: DataFrame) -> DataFrame:
    """Each vector's NEIGHBOURS nearest of all edges found, by ``place``, and every edge that ``joins``."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins")).withColumn(
        "place", F.row_number().over(nearest)).where((F.col("place") <= NEIGHBOURS) | F.col("joins"))


def _in_cells(units: DataFrame, sizes: dict, width: int, turn: int, buckets: int) -> DataFrame:
    """Neighbours within random cells, new ones each turn: vectors on the same side of a few random planes."""
    bits = {label: max(0, (n // CELL_SIZE).bit_length()) for label, n in sizes.items()}
    most = max(bits.values()) or 1
    planes = np.random.default_rng([7, turn]).normal(size=(CELLS * most, width)).astype(np.float32)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            side = (_matrix(batch.column("unit")) @ planes.T > 0).reshape(-1, CELLS, most)
            used = np.array([bits[x] for x in batch.column("label").to_pylist()])
            side &= (np.arange(most) < used[:, None])[:, None]
            codes = side @ (1 << np.arange(most))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    label = units.schema["label"].dataType.simpleString()
    coded = units.mapInArrow(cells, f"vec_id long, label {label}, unit array<float>, cells array<long>")
    members = coded.select("vec_id", "unit", F.posexplode("cells").alias("cell", "code"), "label").select(
        "vec_id", "unit", F.xxhash64("label", "cell", "code", F.lit(turn)).alias("group"), F.lit(-1.0).alias("bound"))
    return _nearest_in_groups(members.withColumn("bucket", F.pmod("group", F.lit(buckets))))


def _descend(units: DataFrame, lists: DataFrame, turn: int, buckets: int) -> DataFrame:
    """Introduce the neighbours of every vector to each other.

    A vector that very many have as neighbour gets several groups, so none grows with its fame.
    """
    fame = lists.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"))
    met = lists.join(fame, "b").select(
        F.col("a").alias("vec_id"), F.xxhash64("b", F.pmod(F.xxhash64("a", F.lit(turn)), "parts")).alias("group"))
    own = lists.select(F.col("b").alias("vec_id"), F.xxhash64("a", F.lit(0).cast("long")).alias("group"))
    full = F.count(F.lit(1)) >= NEIGHBOURS
    bounds = lists.groupBy(F.col("a").alias("vec_id")).agg(F.when(full, F.min("cosine")).otherwise(-1.0).alias("bound"))
    known = units.select("vec_id", "unit").join(bounds, "vec_id", "left").fillna(-1.0, "bound")
    members = met.unionByName(own).distinct().join(known, "vec_id")
    return _nearest_in_groups(members.withColumn("bucket", F.pmod("group", F.lit(buckets))))


def _links(units: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges that join components; those too close to the threshold only if their cosine in double precision reaches it."""
    joins = edges.where("joins")
    sure = F.col("cosine") >= THRESHOLD + UNSURE
    unsure = joins.where(~sure).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = unsure.join(units.select(F.col("vec_id").alias("a"), F.col("unit").alias("x")), "a").join(
        units.select(F.col("vec_id").alias("b"), F.col("unit").alias("y")), "b")
    cosine = F.aggregate(F.zip_with("x", "y", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return joins.where(sure).select("a", "b").unionByName(pairs.where(cosine >= THRESHOLD).select("a", "b"))


def _members(groups: DataFrame) -> np.ndarray:
    """How many vectors are in components of at most NEIGHBOURS vectors, and in larger ones."""
    n = F.col("n")
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.sum(F.when(n <= NEIGHBOURS, n)), F.sum(F.when(n > NEIGHBOURS, n))).first()
    return np.array([x or 0 for x in found])


def _complete(units: DataFrame, groups: DataFrame, total: int, turn: int) -> bool:
    """Whether the components hold all links of nearly every vector in a random sample, new each turn.

    Each sampled vector is compared with every vector of its label.  Those with few links and those
    with many must pass apart, so that a large group cannot hide that pairs are missing.
    """
    placed = units.join(groups, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", "label", "unit", F.coalesce("component_id", "vec_id").alias("component_id"))
    share = min(1.0, max(AUDITED, AUDITED_ROOT * total**0.5) / total)
    place = F.pmod(F.xxhash64("vec_id", F.lit(turn)), F.lit(1_000_000_000)) / 1_000_000_000
    sample = placed.where(place < share).toArrow()
    labels = np.array(sample.column("label").to_pylist(), dtype=object)
    ids, component = sample.column("vec_id").to_numpy(), sample.column("component_id").to_numpy()
    vectors = _matrix(sample.column("unit")) if len(ids) else None
    shared = units.sparkSession.sparkContext.broadcast(
        {label: (ids[labels == label], component[labels == label], vectors[labels == label]) for label in set(labels)})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            theirs = np.array(batch.column("label").to_pylist(), dtype=object)
            units, groups = _matrix(batch.column("unit")), batch.column("component_id").to_numpy()
            for label, (ids, component, wanted) in shared.value.items():
                rows = np.flatnonzero(theirs == label)
                for at in range(0, len(rows), BLOCK):
                    mine = rows[at:at + BLOCK]
                    near = units[mine] @ wanted.T >= THRESHOLD + UNSURE
                    links, right = near.sum(0), (near & (groups[mine][:, None] == component)).sum(0)
                    met = links > 0
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[met]), pa.array(links[met]), pa.array(right[met])], names=["vec_id", "links", "held"])

    # Every vector meets itself once.
    audited = placed.mapInArrow(search, "vec_id long, links long, held long").groupBy("vec_id").agg(
        F.sum("links").alias("links"), F.sum("held").alias("held")).where("links > 1")
    shares = audited.groupBy(F.col("links") <= NEIGHBOURS).agg(F.avg((F.col("links") == F.col("held")).cast("double")).alias("share"))
    return all(r["share"] >= RECALL for r in shares.collect())


def _whole_lists(units: DataFrame, groups: DataFrame) -> DataFrame:
    """Number of links of each different vector, from comparing every component with itself in blocks."""
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component_id").join(units, F.col("node") == F.col("vec_id")).withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["component_id", "vec_id", "unit", "copies"]
    left = dealt.select(*columns, F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("counts"))
    right = dealt.select(*columns, every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("counts"))

    def count(part: pa.Table) -> pa.Table:
        left = part.column("counts").to_numpy(zero_copy_only=False)
        ids, units, copies = part.column("vec_id").to_numpy(), _matrix(part.column("unit")), part.column("copies").to_numpy()
        near = (units[left] @ units[~left].T >= THRESHOLD) & (ids[left][:, None] != ids[~left])
        return pa.table({"vec_id": ids[left], "n_links": near @ copies[~left]})

    return left.unionByName(right).groupBy("component_id", "i", "j").applyInArrow(
        count, "vec_id long, n_links long").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of equal label whose cosine is at least 0.98, and group what links.

    ``vectors`` has vec_id, embedding and label.  Vectors of another
    length count as ones of another label.  Returns
    one row per input row: vec_id, n_links (vectors linked with it),
    component_id (smallest vec_id that links reach) and kept (it is that
    vector itself).  Vectors that are null or zero, hold null or non-finite
    components or have no label link with nothing.  Rows repeated under one
    vec_id count as one vector; other columns are ignored.

    Equal vectors take part as one.  Each round compares the vectors within new random cells and
    introduces the neighbours of each vector to one another.  Rounds go on until one finds hardly any
    new member of a component, small ones counted apart, and the components hold all links of
    at least RECALL of a random sample of vectors, whose links are found by brute force.
    Lists are short, so those of large groups are full of links; to count links,
    the whole component is compared in blocks, and only the
    numbers of links leave the tasks.
    """
    units, copies = distinct_vectors(materialize(unit_vectors(vectors).dropDuplicates(["vec_id"])))
    narrow, width = units.agg(F.min(F.size("unit")), F.max(F.size("unit"))).first()
    if narrow != width:  # each length is a label of its own, and zeros at the end change no cosine
        size = F.size("unit")
        units = materialize(units.withColumns({
            "label": F.concat_ws("/", "label", size.cast("string")),
            "unit": F.concat("unit", F.array_repeat(F.lit(0.0), F.lit(width) - size))}))
    sizes = {r["label"]: r["n"] for r in units.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    ids = vectors.select(F.col("vec_id").cast("long"))
    if not sizes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    total = sum(sizes.values())
    buckets = max(8, total // 1_000)
    rough = units.select("vec_id", "label", F.col("unit").cast("array<float>").alias("unit"))
    held = np.zeros(2)
    for turn in count():
        found = _in_cells(rough, sizes, width, turn, buckets)
        if turn:
            found = found.unionByName(_descend(rough, lists, turn, buckets)).unionByName(lists)
        edges = materialize(_best(found))
        lists = edges.where(F.col("place") <= NEIGHBOURS).select("a", "b", "cosine", F.lit(False).alias("joins"))
        links = _links(units, edges)
        groups = materialize(components(links.union(groups) if turn else links))
        before, held = held, _members(groups)
        if turn and (abs(held - before) <= SETTLED * held).all() and _complete(rough, groups, total, turn):
            break
    found = (
        units.select("vec_id", "copies").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .join(_whole_lists(units, groups), "vec_id", "left")
        .select(F.col("vec_id").alias("first_id"), F.coalesce("component_id", "vec_id").alias("component_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        ids.join(copies.join(found, "first_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )

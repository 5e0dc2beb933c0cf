"""Named entities: gazetteer matching, counts, per-author top lists and weights.

Gazetteer matching is relational.  Each session's tokens that start some entry
give n-grams (lengths 1 to the longest entry), which are joined to the entry table; only the
matches, usually few, are regrouped per session, where a JVM-side ``aggregate``
picks the longest entry at each start and skips overlapped starts, scanning
left to right.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.operators.lexicon import lexicon_words
from samovar.sources.files import materialize


def gazetteer_entries(word_lists: DataFrame, list_name: str = "entity") -> DataFrame:
    """``(entity, k)``: entries as space-joined tokens and their token count."""
    words = lexicon_words(word_lists.where(F.col("list_name") == list_name))
    toks = T.tokens("word")
    return (
        words.select(F.array_join(toks, " ").alias("entity"), F.size(toks).alias("k"))
        .where(F.col("k") > 0)
        .distinct()
    )


def mentions(processed: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per mention: ``(session_id, author, position, entity)``; non-overlapping, longest first."""
    max_k = entries.agg(F.max("k")).first()[0] or 0
    if max_k == 0:
        return processed.select("session_id", "author", F.lit(None).cast("int").alias("position"),
                                F.lit(None).cast("string").alias("entity")).where(F.lit(False))
    # Each word gets those after it as columns of its own row, so that n-grams are compiled expressions.
    later = [F.slice("_toks", i + 1, F.greatest(F.size("_toks"), F.lit(1))).alias(f"w{i}") for i in range(max_k)]
    words = (
        processed.select("session_id", "author", T.tokens("content").alias("_toks"))
        .select("session_id", "author", *later)
        .select("session_id", "author", F.posexplode(F.arrays_zip(*[f"w{i}" for i in range(max_k)])).alias("pos", "w"))
    )
    # Only words that start an entry are worth an n-gram; most start none.
    starts = entries.select(F.substring_index("entity", " ", 1).alias("first")).distinct()
    words = words.withColumn("first", F.col("w.w0")).join(starts, "first", "left_semi")
    gram = lambda k: F.when(F.col("w")[f"w{k - 1}"].isNotNull(), F.struct(
        F.lit(k).alias("k"), F.concat_ws(" ", *[F.col("w")[f"w{i}"] for i in range(k)]).alias("gram")))
    cands = words.select("session_id", "author", "pos", F.explode(F.array(*[gram(k) for k in range(1, max_k + 1)])).alias("g")).where(
        "g is not null").select("session_id", "author", "pos", "g.k", "g.gram")
    table = entries.withColumnRenamed("entity", "gram")
    matched = cands.join(table, ["gram", "k"])
    item = F.struct(F.col("pos"), (-F.col("k")).alias("neg_k"), F.col("gram").alias("entity"))
    grouped = matched.groupBy("session_id", "author").agg(F.sort_array(F.collect_list(item)).alias("m"))
    init = F.struct(
        F.lit(0).alias("next"),
        F.array().cast("array<struct<position:int,entity:string>>").alias("out"),
    )

    def step(acc, m):
        take = m["pos"] >= acc["next"]
        chosen = F.struct(
            (m["pos"] - m["neg_k"]).alias("next"),
            F.array_append(acc["out"], F.struct(m["pos"].alias("position"), m["entity"].alias("entity")))
            .alias("out"),
        )
        return F.when(take, chosen).otherwise(acc)

    picked = grouped.select("session_id", "author", F.explode(F.aggregate("m", init, step)["out"]).alias("x"))
    return picked.select("session_id", "author", F.col("x.position").cast("int").alias("position"),
                         F.col("x.entity").alias("entity"))


def add_mentions(found: DataFrame, more: DataFrame) -> DataFrame:
    """``found`` and those mentions of ``more`` that share no word with any of ``found`` in their session."""
    words = F.size(T.tokens("entity"))
    covered = lambda df: df.withColumn("word", F.explode(F.sequence(F.col("position"), F.col("position") + words - 1)))
    taken = covered(more).join(covered(found).select("session_id", "word"), ["session_id", "word"], "left_semi")
    rest = more.join(taken.select("session_id", "position"), ["session_id", "position"], "left_anti")
    return found.unionByName(rest.select(*found.columns))


def entity_lists(processed: DataFrame, found: DataFrame) -> DataFrame:
    """Per session, its entities in order with repeats; ``[]`` when none was found."""
    lists = found.groupBy("session_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "entity"))), lambda x: x["entity"])
        .alias("entities")
    )
    return processed.select("session_id", "author").join(lists, "session_id", "left").select(
        "session_id", "author", F.coalesce("entities", F.array().cast("array<string>")).alias("entities")
    )


def entity_counts(found: DataFrame) -> DataFrame:
    """Mentions per entity."""
    return found.groupBy("entity").agg(F.count(F.lit(1)).alias("n_mentions"))


def top_entities(found: DataFrame, n: int = 20) -> DataFrame:
    """Each non-NULL author's ``n`` most mentioned entities, ties by entity."""
    counts = found.where(F.col("author").isNotNull()).groupBy("author", "entity").agg(
        F.count(F.lit(1)).alias("n_mentions")
    )
    w = Window.partitionBy("author").orderBy(F.col("n_mentions").desc(), F.col("entity").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("author", F.col("rank").cast("int"), "entity", "n_mentions")
    )


def cloud_weights(top: DataFrame) -> DataFrame:
    """Count over the author's largest count; the window holds at most the top-n rows."""
    w = Window.partitionBy("author")
    return top.select("author", "entity", (F.col("n_mentions") / F.max("n_mentions").over(w)).alias("weight"))


def _frequent_items(k: int):
    """Per-partition frequent-item summary with at most ``k`` counters.

    Each Arrow batch is counted exactly, then merged into the running
    summary; when more than ``k`` items remain, the (k+1)-th largest count is
    subtracted from all and non-positive counters are dropped.  Any item
    holding more than 1/(k+1) of the partition's rows survives.  The last row
    carries the partition's row count under a NULL item.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            counters = counters.add(batch["entity"].value_counts(), fill_value=0)
            if len(counters) > k:
                counters = counters - counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > 0]
        items = [str(e) for e in counters.index]
        yield pd.DataFrame({
            "entity": items + [None],
            "n": [int(c) for c in counters.to_numpy()] + [total],
        })

    return run


def heavy_hitters(found: DataFrame, share: float = 0.01) -> DataFrame:
    """Entities with at least ``share`` of all mentions, in bounded memory.

    Pass one keeps at most ``k = ceil(2 / share)`` counters per task.  An
    entity with ``share`` of all mentions has at least that share in some
    partition, which is more than 1/(k+1) of it, so it survives that
    partition's summary.  The candidates (at most ``k`` per partition) are
    then counted exactly in pass two, so every count listed is exact.
    """
    k = int(math.ceil(2 / share))
    found = materialize(found.select("entity").where(F.col("entity").isNotNull()))  # read by both passes
    summary = materialize(
        found.mapInPandas(_frequent_items(k), "entity string, n long")
    )
    total = summary.where(F.col("entity").isNull()).agg(F.sum("n")).first()[0] or 0
    candidates = summary.where(F.col("entity").isNotNull()).select("entity").distinct()
    exact = entity_counts(found.join(candidates, "entity", "left_semi"))
    return exact.where(F.col("n_mentions") >= F.lit(share * total)).select(
        "entity", F.col("n_mentions").cast("double").alias("n_mentions_est")
    )

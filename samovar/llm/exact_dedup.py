"""Exact deduplication by content hash, with the texts themselves compared inside each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.llm.columns import fold_ascii, whole_text
from samovar.sources.files import materialize

LOWEST = -(2**63)


def content_hash(folded: Column) -> Column:
    """128 bits of a text's SHA-256, in hexadecimal."""
    return F.substring(F.sha2(folded, 256), 1, 32)


def copy_groups(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """Find the groups of equal texts and the row that stays of each.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Returns one row per input row: doc_id, keep_id (largest doc_id of the
    group), group_size, kept and text_sha256.  Rows repeated with the same
    doc_id and text are all marked kept, a null doc_id stays only where its
    whole group has none, and an empty table gives an empty result.  Other
    columns of ``docs`` are ignored.

    Rows group on ``hash_of`` alone, so the shuffle back to documents carries
    no text.  The distinct texts of every hash are counted beforehand, and the
    rows of a hash that stands for several texts are grouped by text instead.
    Copies are combined before the shuffle, so a text that a third of all rows
    share costs one row per task.
    """
    texts = docs.select("doc_id", fold_ascii(whole_text()).alias("folded")).withColumn(
        "hash", hash_of(F.col("folded")))
    sizes = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    groups = materialize(texts.groupBy("hash").agg(*sizes, F.countDistinct("folded").alias("n_texts")))
    marks = texts.select("doc_id", "hash", F.sha2("folded", 256).alias("text_sha256"))
    found = marks.join(groups.where("n_texts = 1").drop("n_texts"), "hash")
    collided = groups.where("n_texts > 1").select("hash")
    if not collided.isEmpty():
        several = texts.join(collided, "hash", "left_semi")
        by_text = several.groupBy("hash", "folded").agg(*sizes)
        found = found.unionByName(
            several.join(by_text, ["hash", "folded"])
            .withColumn("text_sha256", F.sha2("folded", 256)).drop("folded"))
    return found.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts: the one with the largest doc_id.

    All columns of the kept row come from that row.  Of rows that also share
    their doc_id, one stays.  Grouping is by the text itself next to its hash.
    """
    folded = fold_ascii(whole_text())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rank = F.coalesce(F.col("doc_id"), F.lit(LOWEST))
    return (
        docs.groupBy(content_hash(folded).alias("hash"), folded.alias("folded"))
        .agg(F.max_by(row, rank).alias("row")).select("row.*")
    )

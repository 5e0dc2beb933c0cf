"""A blocked Bloom filter made of column expressions, and joins that it spares most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits per block; a key sets one bit in each.
WORDS = 4
KEYS_PER_BLOCK = 8
# 4 words x 65,536 blocks is 2 MB: the filter never grows beyond that, however
# long the list is.  A fuller filter only lets more through to the exact join.
MAX_BLOCKS = 65_536


def block_count(keys: int) -> int:
    """Blocks for so many keys: a power of two, up to MAX_BLOCKS."""
    return min(MAX_BLOCKS, 1 << max(0, (keys // KEYS_PER_BLOCK).bit_length()))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """The bit that ``key`` sets in one word of its block."""
    at = F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def blocked_bloom(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of column ``key``: an array of ``blocks`` structs of 64-bit words.

    The words of a block are combined before the shuffle, and the row's size
    depends on ``blocks`` alone.
    """
    words = [f"w{i}" for i in range(WORDS)]
    set_bits = keys.select(
        _block(F.col("key"), blocks).alias("block"), *[_bit(F.col("key"), i).alias(w) for i, w in enumerate(words)])
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), *[F.lit(0).cast("long").alias(w) for w in words])
    return (
        set_bits.unionByName(every).groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words])
        .agg(F.array_sort(F.collect_list(F.struct("block", *words))).alias("filter"))
    )


def may_contain(bloom: Column, key: Column, blocks: int) -> Column:
    block = bloom[_block(key, blocks)]
    hit = F.lit(True)
    for i in range(WORDS):
        hit = hit & (block[f"w{i}"].bitwiseAND(_bit(key, i)) != 0)
    return hit


def drop_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``dropped``; rows with a null key stay.

    Rows that the filter knows to be absent pass straight through; only the few
    others are shuffled for an exact join.  ``dropped`` should be stored, as it is read several times.
    """
    blocks = block_count(dropped.count())
    bloom = blocked_bloom(dropped.select(F.col(key).alias("key")), blocks)
    possible = F.coalesce(may_contain(bloom.scalar(), F.col(key), blocks), F.lit(False))
    return rows.where(~possible).unionByName(rows.where(possible).join(dropped.select(key), key, "left_anti").select(
        *[F.col(f"`{c}`") for c in rows.columns]))

"""As-of join: attach to each row the latest event of its key at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key are looked at in chunks of this length, so a key with very many rows spreads over tasks.
CHUNK_SECONDS = 3600


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add ``event``, a struct with the other columns and the time of the row's latest event, or null.

    Both tables have ``key`` and ``time``; no two events of a key share a time.
    Inside a chunk a window finds the event; a row before its chunk's first
    event takes the last one of earlier chunks, from a table with one row per
    key and chunk.  Rows without key or time stay with no event.
    """
    row, event = F.struct(*rows.columns), F.struct(*events.columns)
    timed = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    both = timed.select(key, time, row.alias("row")).unionByName(
        events.select(key, time, event.alias("event")), allowMissingColumns=True)
    both = both.withColumn("chunk", F.floor(F.unix_micros(time) / F.lit(1_000_000 * chunk_seconds)))
    # An event at the very time of a row comes before it.
    inside = Window.partitionBy(key, "chunk").orderBy(time, F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("event", F.when(F.col("event").isNotNull(), F.col(time)))
    carried = both.groupBy(key, "chunk").agg(last.alias("last")).select(
        key, "chunk", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = both.withColumn("event", F.last("event", ignorenulls=True).over(inside)).where("row is not null")
    found = found.join(carried, [key, "chunk"]).select("row.*", F.coalesce("event", "carried").alias("event"))
    return found.unionByName(
        rows.where(F.col(key).isNull() | F.col(time).isNull()), allowMissingColumns=True)

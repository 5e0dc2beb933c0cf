"""Sessions: merging each author's bursts of messages.

Rule: order an author's messages by time (NULL last), then id.  A message joins
the previous one's session when both have the same non-NULL author, both times
are set, and the elapsed time cut to whole seconds is at most ``max_gap_seconds``
(optionally taken modulo one day, ``wrap_days``).  Anything else starts a session.

Scale design.  A plain ``Window.partitionBy(author)`` would put an author's
whole history into one task, and a chat bot can send a large share of all
messages.  So the work is split by ``(author, time chunk)``:

1. Within each chunk a ``lag`` window finds the local breaks.
2. A small table with one row per chunk (first/last time, first id, last local
   break) is scanned per author, which links each chunk's first local session
   to the session still open at the end of the previous chunk.
3. Rows are relabelled through a join with that table.

Merging is two-level too: pieces per ``(author, chunk, session)`` are built
where the rows already sit, and only the pieces are shuffled to form sessions.
A session may grow without bound; only the pieces of one session meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samovar.functions import text as T

GAP_SECONDS = 1200
DAY_SECONDS = 86400
MICROS = 1_000_000
DEFAULT_CHUNK_SECONDS = 3600


def _joins(cur_us: Column, prev_us: Column, max_gap_seconds: int, wrap_days: bool) -> Column:
    whole = F.floor((cur_us - prev_us) / F.lit(MICROS))
    if wrap_days:
        whole = F.pmod(whole, F.lit(DAY_SECONDS))
    return prev_us.isNotNull() & (whole <= max_gap_seconds)


def assign_sessions(
    clean: DataFrame,
    max_gap_seconds: int = GAP_SECONDS,
    wrap_days: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Label each message with ``session_id`` (id of its first message) and ``position``.

    Input columns: id, author, created_at, content.  Output adds session_id,
    position (1-based) and chunk.
    """
    return _labelled(clean, max_gap_seconds, wrap_days, chunk_seconds)


def _labelled(clean: DataFrame, max_gap_seconds: int, wrap_days: bool, chunk_seconds: int) -> DataFrame:
    """Labelled messages, hash-partitioned by (author, chunk).

    A message with NULL author or time is a session alone: it gets a negative
    chunk of its own (timed chunks are non-negative), so it sits alone in its
    window partition and needs no separate pass over the input.
    """
    timed_rule = F.col("author").isNotNull() & F.col("created_at").isNotNull()
    us = F.unix_micros("created_at")
    rows = (
        clean.withColumn("us", F.when(timed_rule, us))
        .withColumn(
            "chunk",
            F.when(timed_rule, F.floor(us / F.lit(chunk_seconds * MICROS))).otherwise(-F.col("id") - 1),
        )
        .withColumn("solo", ~F.coalesce(timed_rule, F.lit(False)))
    )
    w = Window.partitionBy("author", "chunk").orderBy("us", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        rows.withColumn(
            "cont",
            F.coalesce(_joins(F.col("us"), F.lag("us").over(w), max_gap_seconds, wrap_days), F.lit(False)),
        )
        .withColumn("rn", F.row_number().over(w))
    )
    rows = rows.withColumn("local_sid", F.last(F.when(~F.col("cont"), F.col("id")), True).over(upto))
    rows = rows.withColumn("start_rn", F.last(F.when(~F.col("cont"), F.col("rn")), True).over(upto))

    # One row per timed chunk, from the narrow columns only.
    # Rows are numbered in time order within the chunk, so plain numeric
    # aggregates (hash-aggregated, no sort) give the first row and the start of
    # the last local session.
    chunks = rows.where(~F.col("solo")).groupBy("author", "chunk").agg(
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.max(F.when(F.col("rn") == 1, F.col("id"))).alias("first_id"),
        F.max_by("local_sid", "rn").alias("last_sid"),
        (F.count(F.lit(1)) - F.max("start_rn") + 1).alias("n_last"),
    ).withColumn(
        "last_break_id", F.when(F.col("last_sid") != F.col("first_id"), F.col("last_sid"))
    )
    cw = Window.partitionBy("author").orderBy("chunk")
    fresh = ~_joins(F.col("first_us"), F.lag("last_us").over(cw), max_gap_seconds, wrap_days)
    chunks = chunks.withColumn("fresh", F.coalesce(fresh, F.lit(True)))
    token = F.coalesce(F.col("last_break_id"), F.when(F.col("fresh"), F.col("first_id")))
    chunks = chunks.withColumn("token", token)
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn(
        "start_sid",
        F.when(F.col("fresh"), F.col("first_id")).otherwise(F.last("token", True).over(before)),
    ).withColumn("grp", F.count("token").over(cw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    gw = Window.partitionBy("author", "grp").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.withColumn("open_count", F.sum("n_last").over(gw))
    chunks = chunks.withColumn(
        "offset", F.when(F.col("fresh"), F.lit(0)).otherwise(F.lag("open_count").over(cw))
    ).select("author", "chunk", "first_id", "start_sid", "offset")

    labelled = rows.join(chunks, ["author", "chunk"], "left")
    in_first = F.col("local_sid") == F.col("first_id")
    return labelled.select(
        "id", "author", "created_at", "content", "chunk",
        F.when(in_first, F.col("start_sid")).otherwise(F.col("local_sid")).alias("session_id"),
        (F.col("rn") - F.col("start_rn") + 1 + F.when(in_first, F.col("offset")).otherwise(0))
        .cast("int").alias("position"),
    )


def _ordered_join(items: Column, value_field: str) -> Column:
    """Join the ``value_field`` of a struct array, sorted by its leading fields, with one space."""
    return F.array_join(F.transform(F.sort_array(items), lambda x: x[value_field]), " ")


def merge_sessions(labelled: DataFrame) -> DataFrame:
    """One row per session: content joined in time order, first/last time, sizes.

    ``labelled`` rows are still partitioned by (author, chunk), so the pieces of
    each session within a chunk form without a shuffle; only pieces move.
    Output: session_id, author, started_at, created_at, content, n_messages, n_words,
    where ``n_words`` is the number of maximal non-white-space runs in the content.
    """
    pieces = labelled.groupBy("author", "chunk", "session_id").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("created_at"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.size(T.tokens("content"))).alias("n_words"),
        F.min(F.struct("created_at", "id")).alias("first_key"),
        _ordered_join(F.collect_list(F.struct("created_at", "id", "content")), "content").alias("piece"),
    )
    return pieces.groupBy("author", "session_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("created_at").alias("created_at"),
        _ordered_join(F.collect_list(F.struct("first_key", "piece")), "piece").alias("content"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_words").alias("n_words"),
    ).select("session_id", "author", "started_at", "created_at", "content", "n_messages", "n_words")


def build_sessions(
    clean: DataFrame,
    max_gap_seconds: int = GAP_SECONDS,
    wrap_days: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """All sessions, before the length filter."""
    return merge_sessions(_labelled(clean, max_gap_seconds, wrap_days, chunk_seconds))


def keep_min_words(sessions: DataFrame, min_words: int = 4) -> DataFrame:
    """Sessions with at least ``min_words`` words."""
    return sessions.where(F.col("n_words") >= min_words)


SESSION_COLUMNS = ["session_id", "author", "started_at", "created_at", "content", "n_messages"]


def stage_counts(all_sessions: DataFrame, min_words: int = 4) -> DataFrame:
    """Rows at the three stages in one pass over the sessions table."""
    return all_sessions.agg(
        F.coalesce(F.sum("n_messages"), F.lit(0)).cast("long").alias("n_messages"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("n_words") >= min_words).alias("n_kept"),
    )


def latest(sessions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest sessions, newest first; a top-k, planned as TakeOrderedAndProject."""
    order = [F.col("created_at").desc_nulls_last(), F.col("session_id").asc()]
    top = sessions.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "session_id", "author", "created_at", "content",
    )

"""Message-level operators: ingest, cleaning and per-message text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.functions.timeparse import parse_send_time, shift_hours, utc_hour
from samovar.sources.tables import CHAT_COLUMNS

MOSCOW_OFFSET_HOURS = 3


def latest_per_id(raw_with_order: DataFrame, columns: list[str], order_col: str = "row_order") -> DataFrame:
    """Keep one row per message id: the one that comes last in table row order.

    Exact repeats carry identical values, so "last wins" also settles them.
    ``max_by`` is an aggregate with a map-side partial step, so repeated ids
    are folded before the shuffle and no per-id sort is needed.  Only
    ``columns`` travel, so the scan reads just those.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        raw_with_order.groupBy("id")
        .agg(F.max_by(payload, F.col(order_col)).alias("m"))
        .select("id", *[F.col(f"m.{c}").alias(c) for c in columns])
    )


# Columns the chat analyses read; the other export columns are never needed there.
ANALYSIS_COLUMNS = ["author", "content", "created_at"]


def ingest(raw_with_order: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One current row per id with export columns unchanged plus parsed ``ts``.

    ``columns`` limits the export columns kept (default: all of them).
    """
    keep = [c for c in (columns or CHAT_COLUMNS) if c != "id"]
    current = latest_per_id(raw_with_order, keep)
    cols = [F.col("id")] + [F.col(c) for c in keep]
    if "created_at" in keep:
        cols.append(parse_send_time("created_at").alias("ts"))
    out = current.select(*cols)
    if columns is None:
        order = [c for c in CHAT_COLUMNS]
        order.insert(order.index("created_at") + 1, "ts")
        out = out.select(*order)
    return out


def without_markup(column: str) -> Column:
    """Text without tags and links."""
    return T.strip_urls(T.strip_tags(column))


def clean_messages(ingested: DataFrame) -> DataFrame:
    """Strip tags and links, drop empty messages, keep the alphabet, shift to Moscow time.

    The step order matters: a link-only message is dropped, while a message of
    punctuation survives as '' after the alphabet step.
    """
    return (
        ingested.select("id", "author", "ts", without_markup("content").alias("content"))
        .where(F.col("content").isNotNull() & (F.col("content") != ""))
        .select(
            "id",
            "author",
            shift_hours("ts", MOSCOW_OFFSET_HOURS).alias("created_at"),
            T.keep_alphabet("content").alias("content"),
        )
    )


def unparsed_times(ingested: DataFrame) -> DataFrame:
    """Quarantine rows whose send time is missing or does not parse."""
    blank = F.col("created_at").isNull() | (T.trim_ws("created_at") == "")
    return ingested.where(F.col("ts").isNull()).select(
        "id", "created_at", F.when(blank, "missing").otherwise("unparsable").alias("reason")
    )


def parsed_times(ingested: DataFrame) -> DataFrame:
    """Raw send time, parsed timestamp and a parsed flag per message."""
    return ingested.select("id", "created_at", "ts", F.col("ts").isNotNull().alias("parsed"))


def moscow_hours(ingested: DataFrame) -> DataFrame:
    """Moscow local time and hour of day per message."""
    local = shift_hours("ts", MOSCOW_OFFSET_HOURS)
    return ingested.select("id", local.alias("local_time"), utc_hour(local).alias("hour"))


def text_column_report(ingested: DataFrame, expr) -> DataFrame:
    """``(id, text)`` for every message with content, ``text = expr(content)``."""
    return ingested.where(F.col("content").isNotNull()).select("id", expr(F.col("content")).alias("text"))


def message_word_counts(ingested: DataFrame) -> DataFrame:
    """Whitespace-separated words per message; NULL content gives NULL."""
    return ingested.select("id", T.word_count("content").alias("n_words"))

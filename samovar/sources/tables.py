"""Declared schemas and readers for the input tables.

Every table is read with a declared schema (no inference).  Where an operator
needs the table's row order (a later re-export supersedes an earlier row, the
first catalogue row wins), ``with_row_order`` adds a sortable key built from the
file path and the row's position inside its Parquet file, which is exact and
independent of how Spark splits the files into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "chat_messages": _schema(
        ("id", LongType()), ("channel", StringType()), ("author_id", LongType()),
        ("author", StringType()), ("content", StringType()), ("created_at", StringType()),
        ("mentions", StringType()), ("pinned", BooleanType()), ("attachments", StringType()),
    ),
    "link_pages": _schema(
        ("url", StringType()), ("status", IntegerType()), ("html", StringType()),
        ("fetched_at", TimestampType()),
    ),
    "word_lists": _schema(("line_id", LongType()), ("list_name", StringType()), ("line", StringType())),
    "lemma_parses": _schema(
        ("token", StringType()), ("parse_rank", IntegerType()), ("lemma", StringType()),
        ("tag", StringType()), ("score", DoubleType()),
    ),
    "book_catalog": _schema(
        ("isbn", StringType()), ("title", StringType()), ("author", StringType()),
        ("year", StringType()), ("publisher", StringType()), ("image_url", StringType()),
    ),
    "book_ratings": _schema(("user_id", LongType()), ("isbn", StringType()), ("rating", IntegerType())),
    "matrix_shapes": _schema(
        ("matrix_id", LongType()), ("pair_id", LongType()), ("side", StringType()),
        ("n_rows", LongType()), ("n_cols", LongType()),
    ),
    "matrix_entries": _schema(
        ("matrix_id", LongType()), ("row_idx", LongType()), ("col_idx", LongType()), ("value", LongType()),
    ),
    "quadratic_pairs": _schema(("pair_id", LongType()), ("f", StringType()), ("g", StringType())),
    "sample_values": _schema(("value_id", LongType()), ("series_id", StringType()), ("x", DoubleType())),
    "sentiment_labels": _schema(("text_id", LongType()), ("text", StringType()), ("sentiment", IntegerType())),
    "word_forms": _schema(
        ("token", StringType()), ("parse_rank", IntegerType()), ("lemma", StringType()),
        ("tag", StringType()), ("score", DoubleType()),
    ),
    "forum_posts": _schema(("post_id", LongType()), ("thread_id", LongType()), ("text", StringType())),
    "name_labels": _schema(("text_id", LongType()), ("text", StringType()), ("names", ArrayType(StringType()))),
}

CHAT_COLUMNS = [f.name for f in SCHEMAS["chat_messages"].fields]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def with_row_order(df: DataFrame, name: str = "row_order") -> DataFrame:
    """Add ``name``: (file path, row index in file), ordered as the table's rows.

    Must be applied directly to a Parquet scan, where the hidden ``_metadata``
    column is available.
    """
    return df.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )

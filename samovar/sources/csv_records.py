"""Records of CSV files whose quoted fields hold line breaks, read by many tasks per file.

Whether a line break ends a record depends on the number of quotes before it in
the file.  Tasks count the quotes of their own lines, a running count over those
totals tells each task how it starts, and then every task cuts its lines into
records by itself.  Only records that cross from one task's lines to another's
are put together in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from samovar.sources.files import CSV_TIMESTAMP_FORMAT, fresh_folder
from samovar.sources.tables import SCHEMAS

# Where a record starts: its file, the split and chunk of lines that hold its first line, and that line's place.
PLACE = "file string, split long, chunk long, line long"


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive lines of one split as one row, with the number of quotes in them."""
    last, chunk = None, count()
    for batch in batches:
        file, split = batch.column("file").dictionary_encode().indices.to_numpy(), batch.column("split").to_numpy()
        cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(split) != 0)) + 1
        for first, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if first == end:
                continue
            if last != (last := (batch.column("file")[first].as_py(), split[first])):
                chunk = count()
            lines = batch.column("value").slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file").slice(first, 1), batch.column("split").slice(first, 1), pa.array([next(chunk)]),
                 pa.array([pc.sum(pc.count_substring(lines, '"')).as_py()], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(lines)], pa.int32()), lines)],
                ["file", "split", "chunk", "quotes", "lines"])


def _cut_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records in each row of lines; ``begun`` and ``ended`` tell whether both ends lie in the row."""
    for batch in batches:
        for row in range(batch.num_rows):
            lines = batch.column("lines")[row].values
            quotes = pc.count_substring(lines, '"').to_numpy()
            after = int(batch.column("before")[row].as_py()) + np.cumsum(quotes)
            starts = np.flatnonzero((after - quotes) % 2 == 0)
            begun = np.ones(len(starts) + 1, bool)
            if len(starts) and starts[0] == 0:
                begun = begun[1:]
            else:
                starts, begun[0] = np.concatenate(([0], starts)), False
            ended = np.ones(len(starts), bool)
            ended[-1] = after[-1] % 2 == 0
            texts = pc.binary_join(pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(lines)), pa.int32()), lines), "\n")
            place = [pa.array([batch.column(c)[row].as_py()] * len(starts), t)
                     for c, t in (("file", pa.string()), ("split", pa.int64()), ("chunk", pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [*place, pa.array(starts), texts, pa.array(begun), pa.array(ended)],
                ["file", "split", "chunk", "line", "text", "begun", "ended"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files at ``path`` as ``text``, with its ``place`` in the files' order.

    Quotes must be doubled inside quoted fields and absent from others.  Header
    lines are records too; empty lines between records are left out.  The lines
    are stored once in the shared folder, so that both steps see the same splits
    even if executors come and go between them.
    """
    folder = fresh_folder(spark, "csv_lines")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    lines.mapInArrow(
        _pack_lines, "file string, split long, chunk long, quotes long, lines array<string>").write.parquet(folder)
    packed = spark.read.parquet(folder)

    # One short row per chunk of lines: what a file's window sorts does not include its text.
    order = Window.partitionBy("file").orderBy("split", "chunk")
    before = packed.select("file", "split", "chunk", (
        F.sum("quotes").over(order) - F.col("quotes")).alias("before"))
    pieces = packed.drop("quotes").join(before, ["file", "split", "chunk"]).mapInArrow(
        _cut_records, f"{PLACE}, text string, begun boolean, ended boolean")
    pieces = pieces.withColumn("place", F.struct("file", "split", "chunk", "line"))

    whole = F.col("begun") & F.col("ended")
    in_file = Window.partitionBy("file").orderBy("place")
    crossing = pieces.where(~whole).withColumn("number", F.sum(F.col("begun").cast("long")).over(in_file))
    crossing = crossing.groupBy("file", "number").agg(
        F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts"))
    records = pieces.where(whole).select("place", "text").unionByName(
        crossing.select("place", F.array_join("parts.text", "\n").alias("text")))
    return records.withColumn("text", F.regexp_replace("text", "\r$", "")).where("text != ''")


def read_chat_csv(spark: SparkSession, path: str, na_values: list[str] | None = None) -> DataFrame:
    """Read a chat export written as CSV with a header and quoted multi-line fields.

    Text such as 'NA' or 'null' stays text unless listed in ``na_values``; a
    bare empty field is NULL and a quoted one is ''.  One large file is read by
    many tasks (see ``csv_records``); ``row_order`` keeps the order of the files'
    rows.
    """
    options = {
        "multiLine": "true", "escape": '"', "mode": "PERMISSIVE", "emptyValue": "", "nullValue": "\u0000",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampFormat": CSV_TIMESTAMP_FORMAT}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["chat_messages"].fields)
    first = (F.col("place.split") == 0) & (F.col("place.chunk") == 0) & (F.col("place.line") == 0)
    rows = csv_records(spark, path).where(~first).select(
        F.from_csv("text", schema, options).alias("row"), F.col("place").alias("row_order")).select("row.*", "row_order")
    for value in na_values or []:
        rows = rows.withColumn("content", F.when(F.col("content") == value, None).otherwise(F.col("content")))
    return rows

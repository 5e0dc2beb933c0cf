"""Derived chat tables kept current while export rows arrive.

Arriving rows (a micro-batch of a stream, or one later run of a batch load)
are appended to a landing table under their run number, together with their
place in the arrival order.  The landing table is the source of truth: the
current row of an id is its last arrival, so re-exports supersede earlier
rows and late rows land where their times say.

Derived tables are stored partitioned by author bucket.  A run recomputes only
the buckets it touches (authors of its rows, and authors of rows it
replaces) from the landing table, and overwrites exactly those bucket
partitions: an upsert at bucket grain.  Because every write is a function of
the landing table up to that run, replaying a run after a failure rewrites
the same partitions with the same rows, so nothing is lost or counted twice.
Each written bucket carries one marker row, so a bucket whose rows all went
away is still overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import messages as M
from samovar.sources.tables import CHAT_COLUMNS, SCHEMAS
from samovar.streaming.sessions import SessionTable

DEFAULT_BUCKETS = 16
NULL_AUTHOR_BUCKET = -1

View = Callable[[DataFrame], DataFrame]


def author_bucket(col: F.Column, n_buckets: int) -> F.Column:
    """Bucket of an author name (NULL authors get their own bucket)."""
    return F.when(col.isNull(), F.lit(NULL_AUTHOR_BUCKET)).otherwise(
        F.pmod(F.xxhash64(col), F.lit(n_buckets))
    ).cast("int")


class ChatViews:
    """A set of derived tables over the chat export, refreshed run by run.

    ``views`` maps a table name to a function from current ingested messages
    (restricted to the touched buckets) to that table's rows, which must carry
    an ``author`` column.
    """

    def __init__(self, spark: SparkSession, state_dir: str, views: dict[str, View],
                 n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.views = views
        self.n_buckets = n_buckets

    @property
    def landing(self) -> str:
        return f"{self.state_dir}/landing"

    def apply(self, rows: DataFrame, run_id: int) -> None:
        """Take in one run of raw rows with ``file`` and ``row`` arrival positions."""
        spark = rows.sparkSession
        order = F.struct(F.lit(run_id).cast("long").alias("run"), F.col("file"), F.col("row"))
        staged = rows.select(*CHAT_COLUMNS, order.alias("row_order"))
        staged.write.mode("overwrite").parquet(f"{self.landing}/run={run_id}")

        arrived = spark.read.parquet(self.landing).where(F.col("run") <= run_id).drop("run")
        current = M.ingest(arrived, M.ANALYSIS_COLUMNS)
        this_run = arrived.where(F.col("row_order.run") == run_id)
        replaced = arrived.where(F.col("row_order.run") < run_id).join(
            this_run.select("id").distinct(), "id", "left_semi"
        )
        touched = (
            this_run.select("author").unionByName(replaced.select("author"))
            .select(author_bucket(F.col("author"), self.n_buckets).alias("bucket")).distinct()
        )
        buckets = sorted(r.bucket for r in touched.collect())
        if not buckets:
            return
        subset = current.where(author_bucket(F.col("author"), self.n_buckets).isin(buckets))
        markers = spark.createDataFrame([(b, True) for b in buckets], "bucket int, _marker boolean")
        for name, view in self.views.items():
            out = view(subset)
            out = out.withColumn("bucket", author_bucket(F.col("author"), self.n_buckets)).withColumn(
                "_marker", F.lit(False)
            )
            (
                out.unionByName(markers, allowMissingColumns=True)
                .repartition("bucket")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket").parquet(f"{self.state_dir}/{name}")
            )

    def read(self, name: str) -> DataFrame:
        table = self.spark.read.parquet(f"{self.state_dir}/{name}")
        return table.where(~F.col("_marker")).drop("bucket", "_marker")


def with_arrival_position(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``row``: where each row sits in the files it was read from."""
    return df.withColumn("file", F.col("_metadata.file_path")).withColumn("row", F.col("_metadata.row_index"))


def stream_export(spark: SparkSession, source: str, views: ChatViews | SessionTable, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Read Parquet export files under ``source`` (a folder or glob) as a stream until caught up.

    Progress is kept in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS["chat_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = with_arrival_position(reader.parquet(source))
    query = (
        rows.writeStream.foreachBatch(lambda batch, batch_id: views.apply(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

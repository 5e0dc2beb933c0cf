"""A saved session table that later runs of the export change only where their messages fall.

Every run of rows is stored with its parsed times, in partitions by month.  A
new row, or one that replaces an earlier row of its id, can only change
sessions that lie within the session gap of its old or new time.  So a run
looks up those, builds them again from their stored messages and the new ones,
and rewrites just the months that hold them.

A run can be stopped anywhere and started again: stored rows are told apart by
run, and sessions left half rewritten still lie near the same messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.functions.timeparse import parse_send_time, shift_hours, utc_date
from samovar.operators import messages as M
from samovar.operators import sessions as S
from samovar.sources.files import materialize

# Messages and sessions meet by author and hour.
HOUR = 3600
NO_TIME = "1900-01-01"
MESSAGE = "id long, author string, content string, ts timestamp, run long, slot date"


def _slot(at: Column | str) -> Column:
    return F.coalesce(F.trunc(utc_date(at), "month"), F.lit(NO_TIME).cast("date"))


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / F.lit(HOUR))


class SessionTable:
    """All sessions of the runs so far, and ``finished``, what ``finish`` makes of them.

    ``finish`` takes sessions and returns rows with their session_id.
    """

    def __init__(self, spark: SparkSession, state_dir: str, finish: Callable[[DataFrame], DataFrame],
                 gap_seconds: int = S.GAP_SECONDS):
        self.spark, self.folder, self.finish, self.gap = spark, state_dir.rstrip("/"), finish, gap_seconds

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException:  # nothing stored yet
            return None

    def _take_in(self, rows: DataFrame, run: int) -> tuple[DataFrame, DataFrame]:
        """Store the run's rows, one per id; returns them and the earlier rows that they replace."""
        order = rows.withColumn("row_order", F.struct("file", "row"))
        M.latest_per_id(order, M.ANALYSIS_COLUMNS).withColumn("ts", parse_send_time("created_at")).select(
            "id", "author", "content", "ts", _slot("ts").alias("slot")
        ).write.mode("overwrite").partitionBy("slot").parquet(f"{self.folder}/messages/run={run}")
        stored = self.spark.read.schema(MESSAGE).parquet(f"{self.folder}/messages")
        new = stored.where(F.col("run") == run)
        old = self._current(stored.where(F.col("run") < run), run).join(new.select("id"), "id", "left_semi")
        old.select("id", "author", "ts", F.col("run").alias("old_run"), "slot").write.mode("overwrite").parquet(
            f"{self.folder}/replaced/run={run}")
        return new, self.spark.read.parquet(f"{self.folder}/replaced/run={run}")

    def _current(self, messages: DataFrame, before: int) -> DataFrame:
        """Messages without those that a run before ``before`` has replaced."""
        replaced = self._stored("replaced")
        if replaced is None:
            return messages
        gone = replaced.where(F.col("run") < before).select("id", F.col("old_run").alias("run"))
        return messages.join(gone, ["id", "run"], "left_anti")

    def _near(self, sessions: DataFrame, points: DataFrame) -> DataFrame:
        """Ids and spans of sessions that lie within the gap of a point (id, author, ts), or consist of it."""
        # The gap is cut to whole seconds, so it reaches nearly a second further.
        reach = F.make_dt_interval(secs=F.lit(self.gap + 1))
        wide = sessions.select("session_id", "author", "slot", "first_ts", "last_ts", F.explode(F.sequence(
            _hour(F.col("first_ts") - reach), _hour(F.col("last_ts") + reach))).alias("hour"))
        timed = points.select(F.col("author"), "ts", _hour(F.col("ts")).alias("hour"))
        spans = wide.join(timed, ["author", "hour"]).where(
            F.col("ts").between(F.col("first_ts") - reach, F.col("last_ts") + reach))
        alone = sessions.where("author is null or first_ts is null").join(
            points.select(F.col("id").alias("session_id")), "session_id", "left_semi")
        columns = ["session_id", "author", "slot", "first_ts", "last_ts"]
        return spans.select(columns).unionByName(alone.select(columns)).distinct()

    def apply(self, rows: DataFrame, run: int) -> None:
        """Take in one run of raw rows with ``file`` and ``row`` arrival positions; runs are numbered from 0."""
        self.spark = rows.sparkSession  # a stream's batches have a session of their own
        new, old = self._take_in(rows, run)
        messages = new
        sessions, near, slots = self._stored("sessions"), None, set()
        if sessions is not None:
            points = new.select("id", "author", "ts").unionByName(old.select("id", "author", "ts"))
            near = materialize(self._near(sessions.where("session_id is not null"), points))
            slots = {r[0] for r in near.select("slot").distinct().collect()}
            # A session's messages lie in the months from its first to its last one.
            months = near.where("first_ts is not null").agg(F.min(_slot("first_ts")), F.max(_slot("last_ts"))).first()
            spans = near.where("author is not null and first_ts is not null").select("author", "first_ts", "last_ts", F.explode(
                F.sequence(_hour(F.col("first_ts")), _hour(F.col("last_ts")))).alias("hour"))
            stored = self.spark.read.schema(MESSAGE).parquet(f"{self.folder}/messages").where(F.col("run") < run)
            held = self._current(stored.where(F.col("slot").between(*months)), run + 1).withColumn(
                "hour", _hour(F.col("ts"))).join(spans, ["author", "hour"]).where("ts between first_ts and last_ts")
            messages = new.unionByName(held.select(new.columns).dropDuplicates(["id"]))
        # Session building reads the messages twice, so they are cleaned once and stored.
        built = S.build_sessions(materialize(M.clean_messages(messages)), max_gap_seconds=self.gap)
        back = lambda c: shift_hours(c, -M.MOSCOW_OFFSET_HOURS)
        built = materialize(built.withColumn("first_ts", back("started_at")).withColumn(
            "last_ts", back("created_at")).withColumn("slot", _slot("first_ts")))
        slots |= {r[0] for r in built.select("slot").distinct().collect()}
        finished = self.finish(built).join(built.select("session_id", "slot"), "session_id")
        self._rewrite("finished", finished, near, slots)
        self._rewrite("sessions", built, near, slots)  # last, as it tells which sessions a run touches

    def _rewrite(self, name: str, rows: DataFrame, gone: DataFrame | None, slots: set) -> None:
        """Replace the sessions ``gone`` by ``rows`` in the months ``slots``; other files stay as they are."""
        if not slots:
            return
        stored = self._stored(name)
        if stored is not None:
            kept = stored.where(F.col("slot").isin(*slots)).join(
                gone.select("session_id").union(rows.select("session_id")), "session_id", "left_anti")
            rows = rows.unionByName(kept.where("session_id is not null"))
        # A row without a session keeps a month's partition when all its sessions have gone.
        marks = self.spark.createDataFrame([(s,) for s in slots], "slot date")
        materialize(rows).unionByName(marks, allowMissingColumns=True).repartition("slot").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{self.folder}/{name}")

    def read(self, name: str = "finished") -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}").where("session_id is not null").drop("slot")

"""Text-file sources and sinks: CSV tables, word lists, shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.functions.text import trim_ws


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, models and checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own under the system temporary folder;
    a cluster session without it is an error, since task-local folders are not
    shared between executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="samovar-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    For inputs read many times (every stage of an estimator reads its training
    rows), this cuts the lineage so the upstream joins run once; the copy lives
    in shared storage, so it survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


# Timestamps in CSV files: microseconds and an explicit offset, so nothing is lost.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header; '' is written as a quoted empty field, NULL as a bare one."""
    (
        df.write.mode("errorifexists")
        .option("header", True).option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""').option("nullValue", "")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by ``write_csv``.

    A bare empty field reads as NULL and a quoted one as ''; the NUL character
    stands for the null text so that '' is not taken for it.
    """
    return (
        spark.read.schema(schema).option("header", True).option("multiLine", True)
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "").option("nullValue", "\u0000")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_word_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read a UTF-8 word-per-line file as ``(list_name, word)`` rows.

    Lines are trimmed of white space and lower-cased; blanks and repeats go.
    A byte-order mark at the very start of the file is dropped by the reader.
    """
    lines = spark.read.text(path)
    return (
        lines.select(F.lit(list_name).alias("list_name"), F.lower(trim_ws("value")).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )

"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and returns a DataFrame; ``run`` writes every result as Parquet
and reads it again, so a stage that fails can start over from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samovar.llm import exact_dedup, language, packing, secret_scan, shingle_join
from samovar.sources.files import fresh_folder
from samovar.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set each document's language and drop what is text in none."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.keep_one_of_similar(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the token ids of all texts into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("redact_secrets", redact_secrets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last stage's."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = fresh_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

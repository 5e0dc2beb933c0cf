"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.llm import (
    exact_dedup, language, packing, phrase_mining, quality, secret_scan, sentence_pieces, sharding, shingle_join,
    url_filter, vector_links, whitening,
)
from samovar.sources.tables import table_path

# Which addresses to train on; the longest rule that fits an address decides.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(rows: int) -> Column:
    """A document's fold: the checksum of its id, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % rows


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.copy_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; one fold of five is held out of learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    models = language.learn_languages(docs.where(~held_out))
    return language.identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; one fold of three is held out of learning."""
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts and positions."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in secret_scan.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.joined(F.col("base")), 256).alias("base_sha256"),
        secret_scan.joined(F.col("spans")).alias("spans"), "n_live")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the address rules let in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), rules)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences; a checksum stands for each piece's ids."""
    return packing.pack(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their output."""
    from samovar.llm.chat_format import format_chats

    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned_texts", "")
    return format_chats(conversations).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies by five-word shingles."""
    return shingle_join.link_similar(_table(spark, data_dir, "documents"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and their group."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the check that they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_pieces(_table(spark, data_dir, "documents"), model)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two and three words that belong together most."""
    return phrase_mining.collocations(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards hold about equally many bytes."""
    return sharding.shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, a row each; deviations beyond 64 bits are null."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "axis"), "n",
        F.expr("try_cast(deviation as long)").alias("deviation"), "identity_error",
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "axis.whitened", "axis.explained",
             "identity_error")

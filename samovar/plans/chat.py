"""Chat analysis jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; the folder holds
one Parquet table per input (``chat_messages``, ``lemma_parses``,
``word_lists``, ...).  Jobs that persist results write to a fresh folder
inside the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.operators import lexicon as L
from samovar.operators import messages as M
from samovar.operators import processing as P
from samovar.operators import sessions as S
from samovar.sources.csv_records import read_chat_csv
from samovar.sources.files import fresh_folder, materialize, read_csv_table, write_csv
from samovar.sources.tables import read_table, with_row_order

log = logging.getLogger(__name__)


# ---- shared building blocks -------------------------------------------------

def ingested(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current row per id; ``columns`` limits the export columns read and kept."""
    return M.ingest(with_row_order(read_table(spark, data_dir, "chat_messages")), columns)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned messages: tags and links stripped, empties dropped, alphabet kept, Moscow time."""
    return M.clean_messages(ingested(spark, data_dir, M.ANALYSIS_COLUMNS))


def all_sessions(spark: SparkSession, data_dir: str, wrap_days: bool = False) -> DataFrame:
    """All sessions of the cleaned messages, before the length filter.

    Session building reads the messages twice, so they are cleaned once and stored.
    """
    return S.build_sessions(materialize(cleaned(spark, data_dir)), wrap_days=wrap_days)


def kept_sessions(spark: SparkSession, data_dir: str, wrap_days: bool = False) -> DataFrame:
    """Sessions with at least four words."""
    return S.keep_min_words(all_sessions(spark, data_dir, wrap_days))


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw word-list table."""
    return read_table(spark, data_dir, "word_lists")


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-parse lemma per known word form."""
    return L.first_parse_lemmas(read_table(spark, data_dir, "lemma_parses"))


def processed(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Kept sessions lower-cased, lemmatised and without punctuation or stop words.

    ``clean`` are the cleaned messages, when the caller has already stored them.
    """
    return P.process_sessions(
        kept_sessions(spark, data_dir) if clean is None else S.keep_min_words(S.build_sessions(clean)),
        lemma_table(spark, data_dir),
        L.stop_word_set(word_lists(spark, data_dir)),
    ).select("session_id", "author", "created_at", "content")


def session_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profanity-lexicon hits and word counts per processed session."""
    lexicon = L.word_list(word_lists(spark, data_dir), "obscene")
    return P.lexicon_hits(processed(spark, data_dir), lexicon)


# ---- jobs -------------------------------------------------------------------

def ingest_chat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with its declared schema, keep the current row per id, write it as a table."""
    raw = read_table(spark, data_dir, "chat_messages")
    out = fresh_folder(spark, "ingest_chat_export")
    M.ingest(with_row_order(raw)).write.parquet(out)
    table = spark.read.parquet(out)
    counts = spark.createDataFrame([(raw.count(), table.count())], "rows_read long, rows_kept long")
    counts.write.parquet(out + "_counts")
    log.info("ingest_chat_export: %s", counts.first().asDict())
    return table


def ingest_csv_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """The ingest job for an export delivered as CSV files: one current row per id."""
    return M.ingest(read_chat_csv(spark, csv_path))


def clean_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per kept message: id, author, Moscow time, cleaned content."""
    return cleaned(spark, data_dir)


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of at least four words: id, author, first/last time, content, size."""
    return kept_sessions(spark, data_dir).select(*S.SESSION_COLUMNS)


def chat_sessions_wrap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions as ``chat_sessions`` with each gap's whole seconds taken modulo one day."""
    return kept_sessions(spark, data_dir, wrap_days=True).select(*S.SESSION_COLUMNS)


def message_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned message with its session id and 1-based position in the session."""
    return S.assign_sessions(cleaned(spark, data_dir)).select("id", "author", "session_id", "position")


def session_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cleaned messages, sessions, and sessions of at least four words."""
    return S.stage_counts(all_sessions(spark, data_dir))


def latest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest kept sessions, ranked newest first."""
    return S.latest(kept_sessions(spark, data_dir), 100)


PROCESSED_CSV_SCHEMA = "content string, author string, created_at timestamp"


def processed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed sessions, saved as a table and as UTF-8 CSV (content, author, created_at)."""
    out = fresh_folder(spark, "processed_sessions")
    processed(spark, data_dir).write.parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    write_csv(table.select("content", "author", "created_at"), out + "/csv")
    return table


def read_processed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed-session CSV written by ``processed_sessions``."""
    return read_csv_table(spark, path, PROCESSED_CSV_SCHEMA)


def lemmatize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept session's lower-cased words replaced by their first-parse lemmas."""
    return P.lemmatize(kept_sessions(spark, data_dir), lemma_table(spark, data_dir)).select(
        "session_id", "content"
    )


def first_parse_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known word form with the lemma of its first parse."""
    return lemma_table(spark, data_dir)


def author_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per author and Moscow hour of day (0-23); empty hours have no row."""
    return P.hourly_activity(processed(spark, data_dir))


def session_lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processed session: lexicon hits and words, zeros included."""
    return session_hits(spark, data_dir)


def author_lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: total lexicon hits, total words and their ratio."""
    return P.per_author_lexicon(session_hits(spark, data_dir))


def author_lexicon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: total lexicon hits."""
    return author_lexicon_usage(spark, data_dir).select("author", "total_hits")


def author_lexicon_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: lexicon hits over words, a ratio of sums."""
    return author_lexicon_usage(spark, data_dir).select("author", "hit_rate")


def polarity_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per processed session: positive and negative word counts and the resulting label."""
    polar = L.lexicon_words(word_lists(spark, data_dir).where(F.col("list_name").isin("positive", "negative")))
    return P.polarity(processed(spark, data_dir), polar)


def author_polarity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: sessions labelled positive, neutral and negative, zero-filled."""
    return P.polarity_crosstab(polarity_sentiment(spark, data_dir))


def author_polarity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: share of sessions per polarity label."""
    return P.polarity_shares(author_polarity_crosstab(spark, data_dir))


def unparsed_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report, also written to its own table."""
    out = fresh_folder(spark, "unparsed_time_rows")
    M.unparsed_times(ingested(spark, data_dir, ["created_at"])).write.parquet(out)
    return spark.read.parquet(out)


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's raw send time, its UTC timestamp and whether it parsed."""
    return M.parsed_times(ingested(spark, data_dir, ["created_at"]))


def moscow_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's Moscow local time and hour of day."""
    return M.moscow_hours(ingested(spark, data_dir, ["created_at"]))


def strip_tags_and_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text without angle-bracket tags and web links."""
    return M.text_column_report(ingested(spark, data_dir, ["content"]), lambda c: T.strip_urls(T.strip_tags(c)))


def keep_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text reduced to Russian and Latin letters, digits and white space."""
    return M.text_column_report(ingested(spark, data_dir, ["content"]), T.keep_alphabet)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text without punctuation or symbols, lower-cased."""
    return M.text_column_report(ingested(spark, data_dir, ["content"]), T.normalize_text)


def message_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of whitespace-separated words per message."""
    return M.message_word_counts(ingested(spark, data_dir, ["content"]))


def lexicon_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word list's distinct trimmed, lower-cased words."""
    return L.lexicon_words(word_lists(spark, data_dir))


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Russian stop words plus two colloquial spellings."""
    return L.stop_word_set(word_lists(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned message text without punctuation and stop words, order and repeats kept."""
    return P.remove_stopwords(cleaned(spark, data_dir), L.stop_word_set(word_lists(spark, data_dir)))

"""Streaming and incremental chat jobs built on ``ChatViews``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samovar.operators import lexicon as L
from samovar.operators import links as G
from samovar.operators import messages as M
from samovar.operators import processing as P
from samovar.operators import sessions as S
from samovar.sources.files import fresh_folder
from samovar.sources.tables import read_table
from samovar.streaming.sessions import SessionTable
from samovar.streaming.views import ChatViews, stream_export


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Kept sessions with an author and a time."""
    return S.keep_min_words(sessions).where("author is not null and started_at is not null").select(*S.SESSION_COLUMNS)


def processed_view(lemmas: DataFrame, stops: DataFrame):
    """View function: processed sessions of the given current messages."""

    def view(current: DataFrame) -> DataFrame:
        kept = S.keep_min_words(S.build_sessions(M.clean_messages(current)))
        return P.process_sessions(kept, lemmas, stops).select("session_id", "author", "created_at", "content")

    return view


def hourly_view(lemmas: DataFrame, stops: DataFrame):
    """View function: sessions per author and hour of the given current messages."""
    processed = processed_view(lemmas, stops)
    return lambda current: P.hourly_activity(processed(current))


def gif_count_view(images: DataFrame):
    """View function: resolved image posts per author of the given current messages."""
    return lambda current: G.image_counts(G.resolve(G.first_link(G.link_messages(current)), images))


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/chat_messages.parque[t]"


def _lookups(spark: SparkSession, data_dir: str):
    lemmas = L.first_parse_lemmas(read_table(spark, data_dir, "lemma_parses"))
    stops = L.stop_word_set(read_table(spark, data_dir, "word_lists"))
    return lemmas, stops


def _run(spark: SparkSession, data_dir: str, job: str, name: str, view) -> DataFrame:
    state = fresh_folder(spark, job)
    views = ChatViews(spark, state + "/state", {name: view})
    stream_export(spark, _source(data_dir), views, state + "/checkpoint")
    return views.read(name)


def streaming_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions kept current by a stream over the export; a batch changes only sessions near its messages."""
    state = fresh_folder(spark, "streaming_chat_sessions")
    table = SessionTable(spark, state + "/state", timed_sessions)
    stream_export(spark, _source(data_dir), table, state + "/checkpoint")
    return table.read()


def streaming_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per author and hour kept current by a stream over the export."""
    return _run(spark, data_dir, "streaming_hourly_activity", "hourly", hourly_view(*_lookups(spark, data_dir)))


def streaming_gif_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author and resolved image kept current by a stream over the export."""
    images = G.page_images(read_table(spark, data_dir, "link_pages"))
    return _run(spark, data_dir, "streaming_gif_counts", "gif_counts", gif_count_view(images))


def processed_session_table(spark: SparkSession, data_dir: str, state_dir: str) -> SessionTable:
    """The saved processed-session table, refreshed by ``SessionTable.apply`` per arriving run."""
    lemmas, stops = _lookups(spark, data_dir)
    return SessionTable(spark, state_dir, lambda sessions: P.process_sessions(
        S.keep_min_words(sessions), lemmas, stops).select("session_id", "author", "created_at", "content"))

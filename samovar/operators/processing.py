"""Session text processing: lemmas, stop words, lexicon and polarity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.functions import text as T
from samovar.functions.timeparse import utc_hour
from samovar.operators.lexicon import count_listed_tokens, explode_tokens

# Sentiment classes and their labels (neutral, positive, negative).
SENTIMENT_LABELS = {0: "нейтрально", 1: "позитив", 2: "негатив"}

# Words are sorted by these to be put together again; a number that tells most sessions apart comes first.
SESSION_KEYS = ["session_id", "author"]


def _regroup(df: DataFrame, keys: list[str], keep, order: list[str], value: str) -> DataFrame:
    item = F.when(keep, F.struct(*[F.col(c) for c in order], F.col(value).alias("v")))
    text = F.array_join(F.sort_array(F.collect_list(item)).getField("v"), " ")
    return df.groupBy(*keys).agg(text.alias("content"))


def _lemma_tokens(sessions: DataFrame, lemmas: DataFrame, keys: list[str]) -> DataFrame:
    """Exploded lower-cased tokens with ``lem``: the first-parse lemma, or the token itself."""
    toks = sessions.withColumn("_toks", T.tokens(F.lower("content")))
    exploded = explode_tokens(toks, "_toks", keys)
    table = lemmas.select(F.col("token").alias("tok"), "lemma")
    return exploded.join(table, "tok", "left").withColumn("lem", F.coalesce("lemma", "tok"))


def lemmatize(sessions: DataFrame, lemmas: DataFrame, keys: list[str] = SESSION_KEYS) -> DataFrame:
    """Replace each lower-cased token by its lemma, ignoring context; same token count."""
    lemmatized = _lemma_tokens(sessions, lemmas, keys)
    return _regroup(lemmatized, keys, F.col("lem").isNotNull(), ["pos"], "lem")


def process_sessions(sessions: DataFrame, lemmas: DataFrame, stop_words: DataFrame,
                     keys: list[str] = SESSION_KEYS + ["created_at"]) -> DataFrame:
    """Lower-case, lemmatise, strip punctuation and drop stop words, in one token pass.

    Done per token, this equals the whole-text sequence (join, delete
    punctuation, lower-case, split), since the steps never create or merge
    white space.  A session whose tokens all go stays with content ''.
    """
    toks = explode_tokens(sessions.withColumn("_toks", T.tokens(F.lower("content"))), "_toks", keys)
    # A lemma is cleaned once in the dictionary, not wherever it occurs.  A token without one is
    # in lower case and holds no white space, so only its punctuation can go.
    table = lemmas.select(F.col("token").alias("tok"), T.tokens(T.normalize_text("lemma")).alias("words"))
    own = F.array(F.nullif(T.strip_punctuation("tok"), F.lit("")))
    sub = toks.join(table, "tok", "left").select(
        *keys, "pos", F.posexplode_outer(F.coalesce("words", own)).alias("sub_pos", "word"))
    stops = stop_words.select("word", F.lit(True).alias("_stop"))
    marked = sub.join(stops, "word", "left")
    keep = F.col("word").isNotNull() & F.col("_stop").isNull()
    return _regroup(marked, keys, keep, ["pos", "sub_pos"], "word")


def remove_stopwords(df: DataFrame, stop_words: DataFrame, key: str = "id", text_col: str = "content") -> DataFrame:
    """Delete punctuation, lower-case, drop stop words; keep order and repeats."""
    toks = df.select(key, T.tokens(T.normalize_text(text_col)).alias("_toks"))
    exploded = explode_tokens(toks, "_toks", [key]).withColumnRenamed("tok", "word")
    stops = stop_words.select("word", F.lit(True).alias("_stop"))
    marked = exploded.join(stops, "word", "left")
    keep = F.col("word").isNotNull() & F.col("_stop").isNull()
    return _regroup(marked, [key], keep, ["pos"], "word").withColumnRenamed("content", "text")


def lexicon_hits(processed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per session: ``hits`` (tokens on the lexicon) and ``words`` (all tokens)."""
    toks = processed.withColumn("_toks", T.tokens(F.lower("content"))).withColumn("words", F.size("_toks"))
    counted = count_listed_tokens(
        toks, ["session_id", "author", "words"], "_toks",
        lexicon.select(F.lit("lexicon").alias("list_name"), "word"), {"lexicon": "hits"},
    )
    return counted.select("session_id", "author", F.col("hits").cast("long"), F.col("words").cast("long"))


def polarity(processed: DataFrame, polar_words: DataFrame) -> DataFrame:
    """Label sessions by counting positive and negative words.

    ``polar_words`` has ``list_name`` in ('positive', 'negative') and ``word``.
    """
    toks = processed.withColumn("_toks", T.tokens("content"))
    counted = count_listed_tokens(
        toks, ["session_id", "author"], "_toks", polar_words, {"positive": "pos", "negative": "neg"},
    )
    sentiment = F.when(F.col("pos") > F.col("neg"), 1).when(F.col("neg") > F.col("pos"), 2).otherwise(0)
    return counted.select(
        "session_id", "author", F.col("pos").cast("long"), F.col("neg").cast("long"),
        sentiment.cast("int").alias("sentiment"),
    ).withColumn("label", label_of("sentiment"))


def label_of(col: str) -> F.Column:
    """Map sentiment class 0, 1, 2 to its label; other values give NULL."""
    pairs = []
    for k, v in SENTIMENT_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(col))


def per_author_lexicon(hits: DataFrame) -> DataFrame:
    """Totals per non-NULL author and the ratio of sums (NULL when no words)."""
    return (
        hits.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.sum("hits").alias("total_hits"), F.sum("words").alias("total_words"))
        .withColumn("hit_rate", F.try_divide(F.col("total_hits").cast("double"), F.col("total_words")))
    )


def polarity_crosstab(labelled: DataFrame) -> DataFrame:
    """Sessions per label and author, zero-filled, with a fixed label order."""
    return (
        labelled.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count_if(F.col("label") == SENTIMENT_LABELS[1]).alias("n_positive"),
            F.count_if(F.col("label") == SENTIMENT_LABELS[0]).alias("n_neutral"),
            F.count_if(F.col("label") == SENTIMENT_LABELS[2]).alias("n_negative"),
        )
    )


def polarity_shares(crosstab: DataFrame) -> DataFrame:
    """Each label count over the author's total."""
    total = F.col("n_positive") + F.col("n_neutral") + F.col("n_negative")
    return crosstab.select(
        "author",
        *[(F.col(f"n_{k}") / total).alias(f"share_{k}") for k in ("positive", "neutral", "negative")],
    )


def hourly_activity(sessions: DataFrame) -> DataFrame:
    """Sessions per author and hour of ``created_at``; hours without sessions have no row."""
    return (
        sessions.where(F.col("author").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("author", utc_hour("created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )

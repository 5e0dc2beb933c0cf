"""Word lists, the lemma dictionary and token lookups against them.

Lookups are joins: a message's tokens are exploded with their positions,
joined to the word table and regrouped by the row's key.  Spark broadcasts the
word table if its size in bytes allows; a larger dictionary takes a shuffle
join, where adaptive execution splits skewed (very common) tokens.  When the input is already hash-partitioned on
its key (as sessions are after merging), the regroup needs no new shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.functions import text as T

# Colloquial spellings added to the Russian stop list.
EXTRA_RUSSIAN_STOP_WORDS = ["чё", "че"]


def lexicon_words(word_lists: DataFrame) -> DataFrame:
    """``(list_name, word)``: lines trimmed of white space, lower-cased, blanks and repeats dropped."""
    return (
        word_lists.select("list_name", F.lower(T.trim_ws("line")).alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def word_list(word_lists: DataFrame, *names: str) -> DataFrame:
    """Distinct words of the named lists, one column ``word``."""
    return lexicon_words(word_lists.where(F.col("list_name").isin(*names))).select("word").distinct()


def stop_word_set(word_lists: DataFrame, list_name: str = "stop", extra=EXTRA_RUSSIAN_STOP_WORDS) -> DataFrame:
    """Words of ``list_name`` as in ``lexicon_words`` plus ``extra`` spellings."""
    base = word_list(word_lists, list_name)
    spark = word_lists.sparkSession
    more = spark.createDataFrame([(w,) for w in extra], "word string")
    return base.unionByName(more).distinct()


def first_parse_lemmas(lemma_parses: DataFrame) -> DataFrame:
    """``(token, lemma)``: the lemma of each token's smallest ``parse_rank``."""
    return lemma_parses.groupBy("token").agg(F.min_by("lemma", "parse_rank").alias("lemma"))


def explode_tokens(df: DataFrame, tokens_col: str, keys: list[str]) -> DataFrame:
    """One row per token with its 0-based ``pos``; a row with no tokens keeps one NULL token."""
    return df.select(*keys, F.posexplode_outer(tokens_col).alias("pos", "tok"))


def count_listed_tokens(df: DataFrame, keys: list[str], tokens_col: str, words: DataFrame,
                        labels: dict[str, str]) -> DataFrame:
    """Per key, the number of tokens found in each word list, as ``labels[list] -> column``.

    ``words`` has columns ``list_name`` and ``word``.  Whole tokens only, repeats
    counted; a word on two lists counts for both.  Rows with no hit stay with 0.
    """
    exploded = explode_tokens(df, tokens_col, keys)
    table = words.select(F.col("word").alias("tok"), "list_name")
    joined = exploded.join(table, "tok", "left")
    aggs = [F.count_if(F.col("list_name") == name).alias(out) for name, out in labels.items()]
    return joined.groupBy(*keys).agg(*aggs)

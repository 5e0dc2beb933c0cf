"""Find the known words that are one edit away from unknown ones, by an index of words with a letter left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without(word: Column, at: Column) -> Column:
    return F.concat(F.left(word, at - 1), F.substr(word, at + 1))


def _keys(word: Column, whole: str, shorter: str) -> Column:
    """Keys of a word: itself, and each way to leave out one letter, with and without its place.

    Two words of one length that agree without the letter at one place differ in
    that letter alone; a word that equals another without a letter lacks just that one.
    """
    places = F.sequence(F.lit(1), F.length(word))
    return F.array_distinct(F.concat(
        F.array(F.concat(F.lit(whole), word)),
        F.transform(places, lambda at: F.concat(F.lit(shorter), _without(word, at))),
        F.transform(places, lambda at: F.concat(at.cast("string"), F.lit("/"), _without(word, at)))))


def one_edit_away(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """(word, meant) for each pair of an unknown and a known word with one letter inserted, deleted or replaced.

    Both tables have distinct non-empty words in ``word``, and no word is in both.
    Words longer than any known one by two letters or more can't match and are left out first.
    A word has many keys, so the tables are merged by key rather than sent whole to every task.
    """
    longest = known.agg(F.coalesce(F.max(F.length("word")), F.lit(0))).first()[0]
    near = unknown.where(F.length("word") <= longest + 1)
    left = near.select("word", F.explode(_keys(F.col("word"), "whole/", "cut/")).alias("key"))
    right = known.select(F.col("word").alias("meant"), F.explode(_keys(F.col("word"), "cut/", "whole/")).alias("key"))
    return left.join(right.hint("merge"), "key").select("word", "meant").distinct()

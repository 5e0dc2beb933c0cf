"""Normal forms of words that no dictionary lists, from the endings of those that are listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The longest ending that is learned; it reaches past the inflection into the stem, which often settles the lemma.
LONGEST_ENDING = 6


def _endings(word: Column) -> Column:
    """All endings of a word, '' included."""
    return F.transform(
        F.sequence(F.lit(0), F.least(F.length(word), F.lit(LONGEST_ENDING))), lambda n: F.right(word, n))


def learn_endings(forms: DataFrame) -> DataFrame:
    """For every ending seen, the most frequent way to turn a form into its lemma.

    ``forms`` has token and lemma.  A way is to cut letters off the end and to
    append others.  Returns ending, cut, append and n, the forms behind it.
    """
    token, lemma = F.lower("token"), F.lower("lemma")
    shared = F.array_max(F.filter(
        F.sequence(F.lit(0), F.least(F.length(token), F.length(lemma))), lambda n: F.left(token, n) == F.left(lemma, n)))
    ways = forms.where("token <> '' and lemma <> ''").select(
        F.explode(_endings(token)).alias("ending"), (F.length(token) - shared).alias("cut"),
        F.substr(lemma, shared + 1).alias("append"))
    counted = ways.groupBy("ending", "cut", "append").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("n", F.negative("cut").alias("kept"), "cut", "append")).alias("way")
    return counted.groupBy("ending").agg(best).select("ending", "way.cut", "way.append", "way.n")


def guess_lemmas(words: DataFrame, endings: DataFrame, column: str = "token") -> DataFrame:
    """Distinct words of ``column`` with ``guess``, the lemma that their longest known ending suggests.

    Case does not matter.  A word is its own guess if nothing would be left of it.
    """
    words = words.select(column).where(F.col(column).isNotNull()).distinct()
    lower = F.lower(column)
    found = words.select(column, F.explode(_endings(lower)).alias("ending")).join(endings, "ending")
    longest = found.groupBy(column).agg(F.max_by(F.struct("cut", "append"), F.length("ending")).alias("way"))
    guess = F.concat(F.left(lower, F.length(lower) - F.col("way.cut")), F.col("way.append"))
    return words.join(longest, column, "left").select(
        column, F.coalesce(F.when(guess != "", guess), lower).alias("guess"))


def with_guessed(lemmas: DataFrame, words: DataFrame, endings: DataFrame) -> DataFrame:
    """The dictionary (token, lemma) with guesses for those of ``words`` (token) that it lacks."""
    unknown = words.select("token").distinct().join(lemmas, "token", "left_anti")
    return lemmas.select("token", "lemma").unionByName(
        guess_lemmas(unknown, endings).withColumnRenamed("guess", "lemma"))

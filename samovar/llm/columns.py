"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(name: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` does just that for pure ASCII text and is much faster there than
    ``translate``, which the rest needs because ``lower`` folds every alphabet.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def text_bytes(docs: DataFrame, name: str = "text") -> int:
    """Total UTF-8 size of a text column, to size groups in proportion to the data."""
    return docs.agg(F.sum(F.octet_length(name))).first()[0] or 0

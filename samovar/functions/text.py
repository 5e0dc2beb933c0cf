"""Column expressions for chat and title text.

Everything here is a native Spark expression (Java regular expressions run
inside whole-stage code generation), so the text steps never leave the JVM.

White space is Unicode white space (tab, line feed, no-break spaces, U+0085,
the U+2000 block, ...) plus the information separators U+001C to U+001F, which
chat exports treat as white space as well.  Character classes have few members,
as Java tests a character against each in turn: one property for all white space
takes about a quarter of the time of its ranges listed one by one.  Tags and links are
looked for only in texts that hold a part of one, as a plain search is much faster.
Word characters are letters, combining marks, decimal digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a character class matching one white-space character.
WS = r"\p{IsWhite_Space}\x1C-\x1F"
# Body of a character class matching one word character.
WORD = r"\p{L}\p{M}\p{Nd}_"

NON_WS_RUN = rf"[^{WS}]+"
WS_EDGES = rf"^[{WS}]+|[{WS}]+$"

# Letters kept by keep_alphabet: the Russian alphabet (with ё/Ё), ASCII letters and digits.
RUSSIAN_LATIN_ALPHABET = r"\p{Alnum}А-яёЁ"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Trim Unicode white space at both ends (a byte-order mark is kept)."""
    return F.regexp_replace(_c(col), WS_EDGES, "")


def strip_tags(col: Column | str) -> Column:
    """Delete every shortest ``<...>`` span that holds no line feed."""
    c = _c(col)
    return F.when(F.contains(c, F.lit("<")), F.regexp_replace(c, r"<[^>\n]*>", "")).otherwise(c)


def strip_urls(col: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` with the run of non-white-space after it."""
    c = _c(col)
    return F.when(F.contains(c, F.lit("://")), F.regexp_replace(c, rf"https?://[^{WS}]+", "")).otherwise(c)


def keep_alphabet(col: Column | str, alphabet: str = RUSSIAN_LATIN_ALPHABET) -> Column:
    """Delete every character outside ``alphabet`` and white space."""
    return F.regexp_replace(_c(col), rf"[^{alphabet}{WS}]", "")


def strip_punctuation(col: Column | str) -> Column:
    """Delete characters that are neither Unicode word characters nor white space."""
    return F.regexp_replace(_c(col), rf"[^{WORD}{WS}]", "")


def normalize_text(col: Column | str) -> Column:
    """Delete punctuation and symbols, then lower-case."""
    return F.lower(strip_punctuation(col))


def tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters; NULL stays NULL, '' gives []."""
    return F.regexp_extract_all(_c(col), F.lit(NON_WS_RUN), 0)


def word_count(col: Column | str) -> Column:
    """Number of whitespace-separated words; NULL for NULL text."""
    return F.when(_c(col).isNotNull(), F.size(tokens(col))).cast("int")


def word_tokens_min2(col: Column | str) -> Column:
    """Maximal runs of two or more Unicode word characters."""
    return F.regexp_extract_all(_c(col), F.lit(rf"[{WORD}]{{2,}}"), 0)


def html_escape(col: Column | str) -> Column:
    """Escape &, <, >, double and single quotes as character references."""
    out = F.replace(_c(col), F.lit("&"), F.lit("&amp;"))
    for raw, ref in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(ref))
    return out

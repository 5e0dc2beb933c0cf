"""Text expressions against Python's own string rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from samovar.functions import text as T

# Python's str.isspace() set: what the expressions must treat as white space.
PY_WS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())
ALPHABET = "аБвёЁzZ09 _-?!.<>/:\t\n\r\x1c\x1f\x85\xa0 　éü😀́️https"


def collect_one(spark, exprs, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [tuple(r) for r in df.select(*[e(F.col("s")).alias(f"c{i}") for i, e in enumerate(exprs)]).collect()]


texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tokens_and_counts_match_python_split(spark, values):
    got = collect_one(spark, [T.tokens, T.word_count], values)
    for v, (toks, n) in zip(values, got):
        assert toks == v.split()
        assert n == len(v.split())


@settings(max_examples=15, deadline=None)
@given(texts)
def test_strip_and_alphabet_match_python_re(spark, values):
    got = collect_one(spark, [T.strip_tags, T.strip_urls, T.keep_alphabet, T.trim_ws], values)
    for v, (tags, urls, alpha, trimmed) in zip(values, got):
        assert tags == re.sub(r"<[^>\n]*>", "", v)
        assert urls == re.sub(r"https?://\S+", "", v)
        assert alpha == re.sub(r"[^а-яА-ЯёЁa-zA-Z0-9\s]", "", v)
        assert trimmed == v.strip()


def test_white_space_set_is_python_set(spark):
    got = collect_one(spark, [T.tokens], ["a" + PY_WS + "b"])
    assert got[0][0] == ["a", "b"]


def test_normalize_keeps_letters_digits_marks(spark):
    got = collect_one(spark, [T.normalize_text], ["Привет, МИР! Café 42_x 😀 ?!", "кто-то"])
    assert got[0][0] == "привет мир café 42_x  "
    assert got[1][0] == "ктото"


def test_word_count_edges(spark):
    got = collect_one(spark, [T.word_count], ["", "   ", None, "?!", "a b"])
    assert [g[0] for g in got] == [0, 0, None, 1, 2]


def test_html_escape_round_trip(spark):
    import html

    raw = ["a&b<c>\"d'e", "https://x.example/?q=1&r=2"]
    got = collect_one(spark, [T.html_escape], raw)
    assert [html.unescape(g[0]) for g in got] == raw

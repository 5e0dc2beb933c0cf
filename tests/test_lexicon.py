"""Word lists, lemmas, stop words, lexicon and polarity counts."""

import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from samovar.operators import lexicon as L
from samovar.operators import processing as P
from samovar.plans import chat


def py_words(path, name):
    rows = pq.read_table(path).to_pylist()
    return {r["line"].strip().lower() for r in rows if r["list_name"] == name} - {""}


def test_lexicon_words_match_python(spark, data_dir):
    got = {(r.list_name, r.word) for r in chat.lexicon_words(spark, data_dir).collect()}
    rows = pq.read_table(f"{data_dir}/word_lists.parquet").to_pylist()
    want = {(r["list_name"], r["line"].strip().lower()) for r in rows} - {(n, "") for n in {r["list_name"] for r in rows}}
    assert got == want
    stop = {r.word for r in chat.stop_word_set(spark, data_dir).collect()}
    assert stop == py_words(f"{data_dir}/word_lists.parquet", "stop") | {"чё", "че"}


def test_first_parse_lemmas(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/lemma_parses.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["token"] not in best or r["parse_rank"] < best[r["token"]][0]:
            best[r["token"]] = (r["parse_rank"], r["lemma"])
    got = {r.token: r.lemma for r in chat.first_parse_lemmas(spark, data_dir).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def py_process(text, lemmas, stops):
    toks = [lemmas.get(t, t) for t in text.lower().split()]
    joined = " ".join(toks)
    cleaned = re.sub(r"[^\w\s]", "", joined).lower()
    return " ".join(t for t in cleaned.split() if t not in stops)


def test_processed_sessions_match_python(spark, data_dir):
    lemmas = {r.token: r.lemma for r in chat.first_parse_lemmas(spark, data_dir).collect()}
    stops = {r.word for r in chat.stop_word_set(spark, data_dir).collect()}
    kept = {r.session_id: r.content for r in chat.chat_sessions(spark, data_dir).collect()}
    got = {r.session_id: r.content for r in chat.processed(spark, data_dir).collect()}
    assert set(got) == set(kept)
    assert got == {k: py_process(v, lemmas, stops) for k, v in kept.items()}
    lem = {r.session_id: r.content for r in chat.lemmatize_sessions(spark, data_dir).collect()}
    assert lem == {k: " ".join(lemmas.get(t, t) for t in v.lower().split()) for k, v in kept.items()}


def test_remove_stopwords_keeps_order_and_repeats(spark):
    # Made-up messages for the test.
    msgs = spark.createDataFrame([(1, "И кот, и КОТ и пёс!"), (2, "и"), (3, "")], "id long, content string")
    stops = spark.createDataFrame([("и",)], "word string")
    got = {r.id: r.text for r in P.remove_stopwords(msgs, stops).collect()}
    assert got == {1: "кот кот пёс", 2: "", 3: ""}


def test_lexicon_hits_whole_tokens(spark):
    sessions = spark.createDataFrame(
        [(1, "a", "heck hecking heck x"), (2, "a", ""), (3, None, "heck")],
        "session_id long, author string, content string",
    )
    lexicon = spark.createDataFrame([("heck",)], "word string")
    got = {r.session_id: (r.hits, r.words) for r in P.lexicon_hits(sessions, lexicon).collect()}
    assert got == {1: (2, 4), 2: (0, 0), 3: (1, 1)}
    per_author = P.per_author_lexicon(P.lexicon_hits(sessions, lexicon)).collect()
    assert [(r.author, r.total_hits, r.total_words, r.hit_rate) for r in per_author] == [("a", 2, 4, 0.5)]


def test_author_lexicon_jobs_agree(spark, data_dir):
    usage = {r.author: r for r in chat.author_lexicon_usage(spark, data_dir).collect()}
    totals = {r.author: r.total_hits for r in chat.author_lexicon_totals(spark, data_dir).collect()}
    rate = {r.author: r.hit_rate for r in chat.author_lexicon_rate(spark, data_dir).collect()}
    assert totals == {a: u.total_hits for a, u in usage.items()}
    assert rate == {a: u.hit_rate for a, u in usage.items()}
    hits = chat.session_lexicon_hits(spark, data_dir)
    assert hits.count() == chat.chat_sessions(spark, data_dir).count()


def test_polarity_labels_and_shares(spark, data_dir):
    labelled = chat.polarity_sentiment(spark, data_dir)
    bad = labelled.where(
        ~(((F.col("pos") > F.col("neg")) & (F.col("sentiment") == 1))
          | ((F.col("neg") > F.col("pos")) & (F.col("sentiment") == 2))
          | ((F.col("neg") == F.col("pos")) & (F.col("sentiment") == 0)))
    )
    assert bad.count() == 0
    assert {r.label for r in labelled.select("label").distinct().collect()} <= {"нейтрально", "позитив", "негатив"}
    cross = {r.author: r for r in chat.author_polarity_crosstab(spark, data_dir).collect()}
    sessions = {r.author: r["count"] for r in labelled.where("author is not null").groupBy("author").count().collect()}
    assert {a: c.n_positive + c.n_neutral + c.n_negative for a, c in cross.items()} == sessions
    for r in chat.author_polarity_shares(spark, data_dir).collect():
        assert abs(r.share_positive + r.share_neutral + r.share_negative - 1.0) < 1e-9


def test_author_summary_matches_its_parts(spark, data_dir):
    from samovar.plans import gifs, summary

    rows = {r.author: r for r in summary.author_summary(spark, data_dir).collect()}
    msgs = {r.author: r["count"] for r in chat.cleaned(spark, data_dir).where("author is not null")
            .groupBy("author").count().collect()}
    assert {a: r.n_messages for a, r in rows.items()} == msgs
    usage = {r.author: r for r in chat.author_lexicon_usage(spark, data_dir).collect()}
    images = {r.author: r.n_images for r in gifs.distinct_gifs_per_author(spark, data_dir).collect()}
    hours = {}
    for r in chat.author_hourly_activity(spark, data_dir).collect():
        hours.setdefault(r.author, []).append((-r.sessions, r.hour))
    for a, r in rows.items():
        assert r.n_hits == (usage[a].total_hits if a in usage else 0)
        assert r.n_words == (usage[a].total_words if a in usage else 0)
        assert r.n_images == images.get(a, 0)
        assert r.peak_hour == (min(hours[a])[1] if a in hours else None)


def test_word_file_reader_trims_and_folds(spark, tmp_path):
    from samovar.sources.files import read_word_file

    # Made-up word file for the test: a byte-order mark, CR line ends, tabs, blanks, repeats.
    path = tmp_path / "words.txt"
    path.write_bytes("\ufeffёлки\r\n  Хрен\t\r\n\r\nхрен\n  \nfoo".encode("utf-8"))
    got = {(r.list_name, r.word) for r in read_word_file(spark, str(path), "obscene").collect()}
    # A byte-order mark that starts the file is an encoding mark, not part of the first word.
    assert got == {("obscene", "ёлки"), ("obscene", "хрен"), ("obscene", "foo")}


def test_lemmas_are_cleaned_in_the_dictionary(spark):
    """Lemmas of several words, of a stop word and of punctuation; tokens without a lemma lose only punctuation."""
    sessions = spark.createDataFrame([(1, "a", "Went x-ray the ... Gone!")], "session_id long, author string, content string")
    lemmas = spark.createDataFrame([("went", "To Go, the"), ("x-ray", "?!")], "token string, lemma string")
    done = P.process_sessions(sessions, lemmas, spark.createDataFrame([("the",)], "word string"), ["session_id", "author"])
    assert [r.content for r in done.collect()] == ["to go gone"]
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace(lemma" in plan[plan.index("Join LeftOuter", plan.index("Join LeftOuter") + 1):]

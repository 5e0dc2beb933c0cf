"""Corpus operators against plain-Python statements of their rules, on small tables made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from samovar.llm import exact_dedup, language, packing, quality, secret_scan, shingle_join, url_filter, vector_links
from samovar.llm.bloom import drop_rows
from samovar.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string"


def table(spark, texts, langs=None, sources=None):
    """Documents with a column whose name clashes with an operator's own."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, vocabulary):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


ENGLISH = "the of and to in that was with for his they from this which have were their said".split()
FRENCH = "le de un être et à il avoir ne je son que se qui ce dans en du elle au où".split()


def test_exact_copies_and_hash_collisions(spark):
    texts = ["Abc", "aBC", "ÀB", "àb", None, "", "x" * 200_000, "other"]
    docs = table(spark, texts)
    fold = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    want = {i: max(j for j, t in enumerate(texts) if fold(t) == fold(texts[i])) for i in range(len(texts))}
    for hash_of in (exact_dedup.content_hash, lambda t: t.substr(1, 0)):  # the second one makes all texts collide
        got = {r["doc_id"]: r for r in exact_dedup.copy_groups(docs, hash_of).collect()}
        assert {i: r["keep_id"] for i, r in got.items()} == want
        assert all(r["kept"] == (i == want[i]) for i, r in got.items())
    kept = exact_dedup.keep_one_copy(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def test_language_learns_and_rejects(spark):
    rng = random.Random(1)
    texts = [words(rng, 30, v) for _ in range(40) for v in (ENGLISH, FRENCH)]
    langs = ["en", "fr"] * 40
    models = language.learn_languages(table(spark, texts, langs))
    odd = [words(rng, 12, ENGLISH), words(rng, 12, FRENCH), None, "", "12 !! 34", words(rng, 50_000, FRENCH)]
    got = [(r["lang_pred"], r["score"]) for r in language.identify(table(spark, odd), models).orderBy("doc_id").collect()]
    assert [g[0] for g in got] == ["en", "fr", "und", "und", "und", "fr"]
    assert all(0 <= s <= 1 for _, s in got)
    kept = language.keep_identified(table(spark, odd), models).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"], r["text"]) for r in kept] == [(0, "en", odd[0]), (1, "fr", odd[1]), (5, "fr", odd[5])]
    assert language.learn_languages(table(spark, [None, ""])) is None
    assert {r["lang_pred"] for r in language.identify(table(spark, odd), None).collect()} == {"und"}
    unlabelled = language.keep_identified(table(spark, odd), None).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"], r["text"]) for r in unlabelled] == [(i, None, odd[i]) for i in (0, 1, 5)]


def test_code_lengths_are_those_of_a_probability_model():
    """All next bytes together have a probability of at most one in every context."""
    windows = np.array([int.from_bytes(w, "big") for w in (b"\0\0\0a", b"\0\0ab", b"\0aba", b"abab", b"baba")])
    models = language.build_models(np.array(["x"] * 5), windows, np.array([1, 3, 2, 5, 4]))
    size = int(models.symbols.max()) + 1
    assert (np.exp2(-models.bits[0].reshape(-1, size)).sum(1) <= 1 + 1e-6).all()


def brute_components(sets):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_shingle_join_equals_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = words(rng, 60, vocabulary).split()
    texts = [None, "", " \n ", "one", "ONE", "one two", "a b c d e", "A b\tc  d e"]
    for _ in range(12):
        base = words(rng, 80, vocabulary).split()
        for edits in range(6):  # a chain of copies, each farther from the first
            texts.append(" ".join(base))
            for _ in range(2):
                base[rng.randrange(80)] = f"new{rng.random()}"
    texts += [" ".join(shared + words(rng, n, vocabulary).split()) for n in range(5, 40)]
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in split]
    monkeypatch.setattr(shingle_join, "FAR_BLOCK", 4)
    monkeypatch.setattr(shingle_join, "MEMBER_BLOCK", 7)
    docs = table(spark, texts).checkpoint()
    got = {r["doc_id"]: r for r in shingle_join.link_similar(docs).collect()}
    want = brute_components(sets)
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    kept = {r["doc_id"] for r in shingle_join.keep_one_of_similar(docs).collect()}
    assert kept == {i for i, r in enumerate(want) if i == r}


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(60), 60)
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (5, 5)], "a long, b long")
    got = {r["node"]: r["component_id"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


def test_drop_rows_keeps_nulls(spark):
    rows = spark.createDataFrame([(i if i else None,) for i in range(50)], "doc_id long")
    left = drop_rows(rows, spark.createDataFrame([(i,) for i in range(1, 50, 2)], "doc_id long"), "doc_id")
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([None, *range(2, 50, 2)])


def test_equal_vectors_count_each_copy(spark):
    rows = [(i, [1.0, 2.0, 3.0], i % 2) for i in range(40)] + [(40, [1.0, 2.0, 3.1], 0), (41, [2.0, 4.0, 6.0], 0), (42, [-3.0, 1.0, 0.0], 0)]
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (19, 1, i == 1) if i % 2 and i < 40 else (21, 0, i == 0) for i in range(42)} | {42: (0, 42, True)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [c + rng.normal(size=16) * 0.05 for c in centres for _ in range(3)] + [centres[0] + rng.normal(size=16) * 0.02 for _ in range(60)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 1), (n + 3, vectors[0].tolist(), None), (n + 4, [None] * 16, 0)]
    got = {r["vec_id"]: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = np.array([v / np.linalg.norm(v) for v in vectors])
    near = (units @ units.T >= 0.98) & (np.arange(n)[:, None] % 2 == np.arange(n) % 2) & ~np.eye(n, dtype=bool)
    found = sum(got[i]["n_links"] for i in range(n))
    assert 0.9 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(n))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(n, n + 5))


def test_pairs_in_a_crowded_cell_meet_and_count_in_the_audit(spark):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    around = lambda centre, cosine, n: unit(cosine * centre + (1 - cosine**2) ** 0.5 * unit(rng.normal(size=(n, 32))))
    topic = around(unit(rng.normal(size=32)), 0.8, 1_000)
    vectors = np.concatenate((topic, around(topic, 0.995, 1_000)))  # i and i + 1,000 are a pair
    members = spark.createDataFrame(
        [(0, 1, i, v.tolist(), -1.0) for i, v in enumerate(vectors)],
        "bucket long, group long, vec_id long, unit array<float>, bound double")
    met = {(r["a"], r["b"]) for r in vector_links._nearest_in_groups(members).collect()}
    assert sum((i, i + 1_000) in met for i in range(1_000)) > 600

    crowd = around(unit(rng.normal(size=32)), 0.999, 1_000)
    units = spark.createDataFrame(
        [(i, 0, v.tolist()) for i, v in enumerate(np.concatenate((vectors[:20], vectors[1_000:1_020], crowd)))],
        "vec_id long, label int, unit array<float>")
    whole = [(i, 40) for i in range(40, 1_040)]
    pairs = [(i, i % 20) for i in range(40)]
    for groups, complete in ((whole + pairs, True), (whole, False)):
        groups = spark.createDataFrame(groups, "node long, component_id long")
        assert vector_links._complete(units, groups, 1_040, 0) == complete


def test_secrets_match_the_rules(spark):
    # Credentials made up for the test.
    texts = ['é password = "abc" token: abcdef12', "AKIA" + "A1" * 8 + " " + "AKIA" + "B" * 5, "0123456789abcdef" * 2,
             "api_key=" + "0a" * 15, None, "", "opaque Zz9" + "x7Q" * 8, "example Yy1" + "k3P" * 8] + ["example Yy1" + "k3P" * 8] * 4
    docs = table(spark, texts, sources=[f"s{i}" for i in range(len(texts))])
    got = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]]
           for r in secret_scan.scan_secrets(docs).orderBy("doc_id").collect()]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text, spans in zip(texts, got):
        base = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        base += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        base += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert set(base) <= set(spans)
    assert got[6] == [("opaque", 7, 34)]  # one owner only
    assert got[7] == []  # many owners: an example
    cleaned = [r["text"] for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert cleaned[0] == 'é password = "abc" <secret>' and cleaned[2] == "<secret>"
    assert cleaned[4:] == [None, "", "opaque <secret>", *texts[7:]]


def test_a_value_in_many_documents_of_one_owner_is_an_example(spark):
    # Credentials made up for the test.
    few, many = "Zz9" + "x7Q" * 8, "Yy1" + "k3P" * 8
    texts = [f"{few} {i}" for i in range(10)] + [f"{many} {i}" for i in range(11)]
    docs = table(spark, texts, sources=["one"] * len(texts))
    found = secret_scan.scan_secrets(docs.union(docs)).select("doc_id", "n_live").distinct().collect()
    assert {r["doc_id"]: r["n_live"] for r in found} == {i: int(i < 10) for i in range(21)}
    cleaned = [r["text"] for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()]
    assert cleaned == [f"<secret> {i}" for i in range(10)] + texts[10:]


def test_urls_take_the_longest_rule(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?q#f", "https://example.org/en/12", "https://example.org/en/2",
            "http://fr.com", "http://fr.com/de/", "http://notexample.org#x", "ftp://com/fr/a"]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("page_id").collect()]
    for url, found in zip(urls, got):
        m = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
        host, path = m[1].lower(), m[2]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert found == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = [None, "", "It's ok, café. N° 5.,", "<|ENDOFTEXT|> <|endoftext|>, x", "ΣΑΣ ΟΔΟΣ. É", words(rng, 9_000, ENGLISH)]
    texts += [words(rng, rng.randrange(1, 400), ENGLISH + FRENCH) for _ in range(80)]
    pieces = packing.pack(table(spark, texts), path).collect()
    for i, text in enumerate(texts):
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == i)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == want
    for sequence in {p["sequence_id"] for p in pieces}:
        inside = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [o for o, _ in inside] == np.cumsum([0] + [n for _, n in inside])[:-1].tolist()
        assert sum(n for _, n in inside) <= packing.WINDOW
    total = sum(p["length"] for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == -(-total // packing.WINDOW)


def test_token_ids_equal_the_librarys_on_odd_texts():
    """Random strings of letters, marks that combine with them, signs, white space and special tokens, made up for the test."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, library = random.Random(7), Tokenizer.from_file(path)
    parts = [*"aAzZjJwW09 \t\n'.,!<|>-_\u030a\u030c\u0301éÉßÄ×÷ÿİ\x85\xa0\u2003\x1c½日ſ\u212a", "'s", "'re", "<|endoftext|>", "don't"]
    texts = ["J\u030c", "W\u030a", None, ""] + ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5_000)]
    for text, ids in zip(texts, packing.encode_texts(pa.array(texts), path), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)
    texts = [words(rng, 40, ENGLISH) if i % 2 else words(rng, 40, ["!!", "buy", "$$", *ENGLISH[:4]]) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200)] + [(250, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(table(spark, [*texts, None, ""]), labels).collect()}
    assert len(got) == 302 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == (i % 2 == 1) for i in range(200, 300)) >= 95
    assert {r["score"] for r in quality.score_quality(table(spark, texts[:3]), labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("name", ["piece_bpe_32k.model"])
def test_pieces_equal_the_library(spark, name):
    from sentencepiece import SentencePieceProcessor

    from samovar.llm.sentence_pieces import encode_pieces

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(7)
    texts = [None, "", " ", "  two  spaces ", "a\n\n\tb\r\n", "日本語 🎉 naïve", "x" * 3_000, "for(i=0;i<10;++i){}"]
    texts += [words(rng, 200, ENGLISH + FRENCH) + "".join(chr(rng.randrange(33, 1_500)) for _ in range(50)) for _ in range(20)]
    model = SentencePieceProcessor(model_file=path)
    for row in encode_pieces(table(spark, texts), path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == model.encode(text)
        assert row["same_text"] and row["n_pieces"] == len(model.encode(text))


def test_vectors_of_several_lengths_link_within_their_length(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0, 0.0], 1), (2, [0.999, 0.01], 1), (3, [1.0, 0.001, 0.0], 1), (4, [1.0, 0.0], 2)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4)}


def test_rows_are_dropped_from_tables_with_odd_column_names(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, `odd.name` string")
    assert [r[1] for r in drop_rows(rows, rows.where("id = 1").select("id"), "id").collect()] == ["b", "c"]


def test_many_languages_leave_room_for_long_contexts():
    """Twelve languages of random letters, made up for the test."""
    rng = np.random.default_rng(3)
    windows = rng.integers(97, 220, (12, 4_000, 4)) @ np.array([1 << 24, 1 << 16, 1 << 8, 1])
    names = np.repeat([f"l{i}" for i in range(12)], 4_000)
    models = language.build_models(names, windows.ravel(), np.ones(48_000, np.int64))
    size = int(models.symbols.max()) + 1
    assert len(np.unique(models.context)) > language.MAX_CONTEXTS / 3
    assert models.bits.shape[1] <= (language.MAX_CONTEXTS + 1) * size

"""Phrase mining, sharding and whitening against plain statements of their rules, on small tables made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from samovar.llm import phrase_mining, sharding, whitening

SCHEMA = "doc_id long, text string, lang string, word string, shard string, n int"


def documents(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, text, lang, "x", "y", 1) for i, (text, lang) in enumerate(rows)], SCHEMA)


def brute_collocations(rows, top, min_count):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = defaultdict(list)
    frequent = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    for (lang, words), a in frequent.items():
        around = [b for (other, w), b in frequent.items() if other == lang and len(w) > len(words)
                  and words in (w[:2], w[1:])]
        if any(100 * b >= 50 * a for b in around):
            continue
        score, _, left, right = min(
            (10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
             counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
        found[lang].append((-score, -a, " ".join(words).encode(), a, left, right, totals[lang], score))
    return sorted((lang, i + 1, x[2].decode(), *x[3:]) for lang, xs in found.items() for i, x in enumerate(sorted(xs)[:top]))


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "CHUNK_BYTES", 500)
    rng = random.Random(3)
    vocabulary = ["new", "New", "york", "été", "ÉTÉ", "a", "b", "c d", "x1", "日本"]
    texts = [" ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "!", "\n"]) for _ in range(rng.randrange(60)))
             for _ in range(60)]
    rows = [(t, rng.choice(["en", "fr", None])) for t in texts] + [(None, "en"), ("", "xx"), (" .\t. ", "xx")]
    rows += [("one two three " * 2_000, "en")] + [(texts[0], "en")] * 3
    for top in (10_000, 3):
        got = phrase_mining.collocations(documents(spark, rows), top=top, min_count=4)
        assert sorted(map(tuple, got.collect())) == brute_collocations(rows, top, 4)
    assert phrase_mining.collocations(documents(spark, rows[:0])).count() == 0


def shard_sizes(rows):
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = [None, "", "é" * 40] + ["".join(rng.choices("abc ", k=rng.randrange(1, 400))) for _ in range(300)]
    texts += [t for t in texts[3:60] for _ in range(rng.randrange(4))]
    got = sharding.shard_documents(documents(spark, [(t, None) for t in texts]), 5).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    sizes = shard_sizes(got)
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 400
    shards = defaultdict(set)
    for r in got:
        shards[texts[r["doc_id"]] or ""].add(r["shard"])
    assert sum(len(s) > 1 for s in shards.values()) <= 5  # a full shard may cut a group


def test_copies_larger_than_a_shard_fill_several(spark):
    texts = ["same text"] * 700 + [f"text {i}" for i in range(300)]
    got = sharding.shard_documents(documents(spark, [(t, None) for t in texts]), 4).collect()
    sizes = shard_sizes(got)
    assert max(sizes.values()) - min(sizes.values()) <= 20
    held = Counter(r["shard"] for r in got if r["doc_id"] < 700)
    assert sum(n > 30 for n in held.values()) <= 4
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def test_given_links_draw_documents_together(spark):
    docs = documents(spark, [(f"text number {i:03}", None) for i in range(400)])
    links = spark.createDataFrame([(i, i // 10) for i in range(200)] + [(i, (i + 5) // 10) for i in range(0, 200, 5)],
                                  "doc_id long, key long").distinct()
    shard = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(docs, 4, links).collect()}
    cut = sum(shard[i] != shard[i + 1] for i in range(199) if i // 10 == (i + 1) // 10)
    assert cut < 40  # 135 of 180 by chance


@pytest.mark.parametrize("rows, size", [(3, 6), (50, 6), (20, 30)])
def test_rank_one_updates_give_the_scatter(rows, size):
    rng = np.random.default_rng(rows)
    vectors = rng.integers(99_000, 101_000, (rows, size))
    vectors[:, 1] = vectors[:, 2]
    vectors[rows // 2:] = vectors[:rows - rows // 2]
    spectrum = whitening.empty_spectrum(size)
    for at in range(0, rows, 7):
        spectrum = whitening.add_block(spectrum, vectors[at:at + 7])
    apart = vectors - vectors.mean(0)
    np.testing.assert_allclose(
        spectrum.vectors * spectrum.values @ spectrum.vectors.T, apart.T @ apart, atol=1e-12 * (apart**2).sum())
    np.testing.assert_allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors_equal_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(90, 10)) * np.linspace(0.001, 3, 10)).tolist()
    good += [good[0]] * 5
    odd = [None, [], [1.0] * 9 + [None], [float("nan")] + [0.0] * 9, [float("inf")] * 10, [1.0, 2.0]]
    table = spark.createDataFrame(
        [(i, v, "x", 1) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, vector string, n int")
    got = sorted(whitening.whiten(table.repartition(5)).collect())
    x = np.floor(np.array(good) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    white = np.array([r["whitened"] for r in got])
    np.testing.assert_allclose(white * np.sign((white * want).sum(0)), want, atol=1e-8)
    assert [r["vec_id"] for r in got] == list(range(n))
    assert [int(r["deviation"]) for r in got] == ((n * x - sums) ** 2).sum(1).tolist()
    np.testing.assert_allclose(got[0]["explained"], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert got[0]["identity_error"] < 1e-9
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 3")).first()["whitened"] == []
    assert whitening._exact_squares(np.array([[2**40 + 3, -(2**41) - 1]])) == [(2**40 + 3) ** 2 + (2**41 + 1) ** 2]

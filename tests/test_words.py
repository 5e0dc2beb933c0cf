"""Guessed lemmas and misspelt words."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from samovar.operators import lemmas as L
from samovar.operators import topics
from samovar.operators.spelling import one_edit_away
from samovar.plans import forum, text_models


def test_guesser_beats_its_gates_and_ignores_case(spark, data_dir):
    rows = text_models.lemma_guesser(spark, data_dir).collect()
    assert all(r.guess for r in rows) and len({r.token for r in rows}) == len(rows)
    right = sum(r.guess == r.lemma for r in rows) / len(rows)
    assert right >= 0.8 and right > sum(r.token == r.lemma for r in rows) / len(rows)


def test_dictionary_goes_before_guesses(spark):
    forms = [("кошками", "кошка"), ("мышками", "мышка"), ("книжками", "книжка"), ("шёл", "идти"), ("a", "")]
    known = spark.createDataFrame(forms, "token string, lemma string")
    words = spark.createDataFrame([("ложками",), ("ЛОЖКАМИ",), ("шёл",), ("xyz",), ("ложками",), (None,)], "token string")
    got = {r.token: r.lemma for r in L.with_guessed(known, words, L.learn_endings(known)).collect()}
    assert got == dict(forms) | {"ложками": "ложка", "ЛОЖКАМИ": "ложка", "xyz": got["xyz"]} and got["xyz"]


def distance_is_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_equals_comparing_all_words(spark):
    rng = random.Random(5)
    words = list({"".join(rng.choices("аб1/😀", k=rng.randrange(1, 6))) for _ in range(400)} | {"а" * 3_000})
    known, unknown = words[::2], words[1::2]
    frame = lambda ws: spark.createDataFrame([(w,) for w in ws], "word string")
    got = one_edit_away(frame(unknown), frame(known)).collect()
    assert sorted(map(tuple, got)) == sorted((u, k) for u in unknown for k in known if distance_is_one(u, k))


def test_misspelt_words_count_all_uses(spark, tiny_dir):
    rows = forum.misspelt_words(spark, tiny_dir).collect()
    texts = " ".join(r.content for r in forum.clean_posts(spark, tiny_dir).collect())
    from samovar.plans import chat
    used = (texts + " " + " ".join(r.content for r in chat.cleaned(spark, tiny_dir).collect())).lower().split()
    assert rows and all(r.n_uses == used.count(r.word) and distance_is_one(r.word, r.meant) for r in rows)
    assert any(r.is_obscene for r in rows)


def test_topics_follow_threads_and_only_words_count(spark, data_dir):
    thread = {r.post_id: r.thread_id for r in spark.read.parquet(f"{data_dir}/forum_posts.parquet").collect()}
    topic = {r.post_id: r.topic for r in forum.forum_topics(spark, data_dir).collect()}
    assert set(topic.values()) <= set(range(20))
    pairs = Counter((thread[a] == thread[b], topic[a] == topic[b]) for a, b in combinations(topic, 2))
    assert pairs[True, True] >= 0.5 * (pairs[True, True] + pairs[True, False])
    assert pairs[False, True] <= 0.25 * (pairs[False, True] + pairs[False, False])


def test_word_order_does_not_change_the_topic(spark):
    rng = random.Random(2)
    themes = [[f"{t}{i}" for i in range(12)] for t in "abcdef"]
    texts = [rng.choices(rng.choice(themes), k=8) for _ in range(150)] + [["unknown"]]
    rows = [(i, rng.sample(t, len(t))) for _ in range(2) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, words array<string>")
    model = topics.fit_topics(table, topics=6)
    assert len({(r.id, r.topic) for r in topics.main_topics(model, table, "id").collect()}) == len(texts)
    strongest = topics.strongest_words(model, 5).collect()
    assert len(strongest) == 30 and all(r.word and r.weight > 0 for r in strongest)


def test_word_keys_are_not_sent_whole_to_every_task(spark):
    words = lambda *ws: spark.range(1).select(F.explode(F.array(*map(F.lit, ws))).alias("word"))
    pairs = one_edit_away(words("кит", "лес"), words("кот", "лист"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert list(map(tuple, pairs.collect())) == [("кит", "кот")]

"""Gazetteer mentions against a sequential longest-match scan."""

from pyspark.sql import functions as F

from samovar.operators import entities as E


def scan(tokens, entries):
    longest = max((len(e) for e in entries), default=0)
    out, i = [], 0
    while i < len(tokens):
        hit = None
        for k in range(min(longest, len(tokens) - i), 0, -1):
            if tuple(tokens[i:i + k]) in entries:
                hit = k
                break
        if hit:
            out.append((i, " ".join(tokens[i:i + hit])))
            i += hit
        else:
            i += 1
    return out


def test_longest_non_overlapping_matches(spark):
    entries = spark.createDataFrame([("a b",), ("b c",), ("a",), ("c",), ("a b c d",)], "word string")
    table = E.gazetteer_entries(entries.withColumn("list_name", F.lit("entity")).withColumnRenamed("word", "line"))
    sessions = spark.createDataFrame(
        [(1, "x", "a b c a b c d c"), (2, "x", ""), (3, "y", "b c c")], "session_id long, author string, content string"
    )
    got = sorted((r.session_id, r.position, r.entity) for r in E.mentions(sessions, table).collect())
    ent = {tuple(e.split()) for e in ["a b", "b c", "a", "c", "a b c d"]}
    want = sorted(
        (sid, p, e) for sid, text in [(1, "a b c a b c d c"), (2, ""), (3, "b c c")] for p, e in scan(text.split(), ent)
    )
    assert got == want


def test_found_names_fill_in_between_listed_ones(spark):
    schema = "session_id long, author string, position int, entity string"
    # Made-up mentions for the test.
    listed = spark.createDataFrame([(1, "x", 2, "a b")], schema)
    more = spark.createDataFrame([(1, "x", 1, "c a"), (1, "x", 3, "b"), (1, "x", 4, "d"), (2, "x", 2, "a")], schema)
    got = {(r.session_id, r.position, r.entity) for r in E.add_mentions(listed, more).collect()}
    assert got == {(1, 2, "a b"), (1, 4, "d"), (2, 2, "a")}


def test_heavy_hitters_bounded_summary(spark):
    # Made-up mentions for the test: one item with 40%, one with 1.5%, a long tail of singletons.
    rows = [("hot",)] * 400 + [("warm",)] * 15 + [(f"tail{i}",) for i in range(585)]
    found = spark.createDataFrame(rows, "entity string").repartition(7)
    got = {r.entity: r.n_mentions_est for r in E.heavy_hitters(found, 0.01).collect()}
    assert got == {"hot": 400.0, "warm": 15.0}


def test_heavy_hitters_work_mentions_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(i):
        worked_out.add(1)
        return f"name{i % 3}"

    # Spark may not repeat this one within a pass, so each pass counts once.
    found = spark.range(30).select(name.asNondeterministic()("id").alias("entity"))
    assert {r.entity: r.n_mentions_est for r in E.heavy_hitters(found).collect()} == {f"name{i}": 10.0 for i in range(3)}
    assert worked_out.value == 30


def test_only_words_that_start_an_entry_give_ngrams(spark):
    lists = spark.createDataFrame([("entity", "new york city"), ("entity", "york")], "list_name string, line string")
    sessions = spark.createDataFrame([(1, "a", "old york new york city new york")], "session_id long, author string, content string")
    found = E.mentions(sessions, E.gazetteer_entries(lists))
    assert sorted((r.position, r.entity) for r in found.collect()) == [(1, "york"), (2, "new york city"), (6, "york")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan[plan.index("explode("):]  # below the n-grams

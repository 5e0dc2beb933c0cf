"""Session building against a plain sequential implementation."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from samovar.operators import sessions as S
from samovar.plans import chat

CLEAN_SCHEMA = "id long, author string, created_at timestamp, content string"


def sequential_sessions(rows, max_gap=1200, wrap_days=False):
    """Reference: walk each author's messages in (time, id) order."""
    by_author = defaultdict(list)
    out = {}
    for r in rows:
        if r["author"] is None or r["created_at"] is None:
            out[r["id"]] = (r["id"], 1)
        else:
            by_author[r["author"]].append(r)
    for msgs in by_author.values():
        msgs.sort(key=lambda r: (r["created_at"], r["id"]))
        prev = None
        for r in msgs:
            joins = False
            if prev is not None:
                whole = (r["created_at"] - prev["created_at"]) // dt.timedelta(seconds=1)
                if wrap_days:
                    whole %= 86400
                joins = whole <= max_gap
            if joins:
                sid, pos = out[prev["id"]]
                out[r["id"]] = (sid, pos + 1)
            else:
                out[r["id"]] = (r["id"], 1)
            prev = r
    return out


def spark_labels(spark, rows, **kw):
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = S.assign_sessions(df, **kw).select("id", "session_id", "position").collect()
    return {r.id: (r.session_id, r.position) for r in got}


def t(seconds):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


# Made-up messages for the test, placed on the gap boundaries.
EDGE_ROWS = [
    (1, "a", t(0), "x"),
    (2, "a", t(1200.9), "x"),              # 1200.9 s joins
    (3, "a", t(1200.9 + 1201), "x"),       # 1201 s splits
    (4, "b", t(1300), "x"),                # other authors never interrupt
    (5, "a", t(1200.9 + 1201 + 86400 + 300), "x"),  # a day and 5 minutes splits
    (6, None, t(10), "x"),                 # NULL author: alone
    (7, "a", None, "x"),                   # NULL time: alone
    (8, "a", t(1200.9 + 1201 + 86400 + 300 + 5), ""),
    (9, "a", t(0), "same time, larger id"),
]


@pytest.mark.parametrize("chunk_seconds", [1, 7, 600, 3600, 86400 * 30])
def test_edge_rows_any_chunking(spark, chunk_seconds):
    rows = [dict(zip(["id", "author", "created_at", "content"], r)) for r in EDGE_ROWS]
    want = sequential_sessions(rows)
    assert spark_labels(spark, EDGE_ROWS, chunk_seconds=chunk_seconds) == want
    assert want[2] == (1, 3) and want[3] == (3, 1) and want[5] == (5, 1) and want[8] == (5, 2)


def test_wrap_days_joins_day_gaps(spark):
    rows = [dict(zip(["id", "author", "created_at", "content"], r)) for r in EDGE_ROWS]
    want = sequential_sessions(rows, wrap_days=True)
    assert spark_labels(spark, EDGE_ROWS, wrap_days=True, chunk_seconds=600) == want
    assert want[5][0] == want[3][0]


def test_long_chain_across_many_chunks(spark):
    # one session every 1000 s for two days: crosses many hour chunks
    rows = [(i, "bot", t(i * 1000), "w") for i in range(1, 180)] + [(500, "bot", t(179 * 1000 + 5000), "w")]
    dicts = [dict(zip(["id", "author", "created_at", "content"], r)) for r in rows]
    assert spark_labels(spark, rows, chunk_seconds=3600) == sequential_sessions(dicts)


def test_real_export_matches_sequential(spark, data_dir):
    clean = chat.cleaned(spark, data_dir)
    rows = [r.asDict() for r in clean.select("id", "author", "created_at").collect()]
    want = sequential_sessions(rows)
    got = S.assign_sessions(clean).select("id", "session_id", "position").collect()
    assert {r.id: (r.session_id, r.position) for r in got} == want
    wrapped = S.assign_sessions(clean, wrap_days=True).select("id", "session_id").collect()
    want_w = sequential_sessions(rows, wrap_days=True)
    assert {r.id: r.session_id for r in wrapped} == {k: v[0] for k, v in want_w.items()}


def test_merge_joins_in_time_order_and_counts_words(spark):
    rows = [
        (1, "a", t(0), "один два"),
        (3, "a", t(5), ""),
        (2, "a", t(10), "три"),
        (4, "a", t(5000), "x"),
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    got = {r.session_id: r for r in S.build_sessions(df, chunk_seconds=7).collect()}
    assert got[1].content == "один два  три"
    assert got[1].n_messages == 3 and got[1].n_words == 3
    assert got[1].started_at == t(0) and got[1].created_at == t(10)
    assert got[4].n_words == 1
    kept = S.keep_min_words(S.build_sessions(df)).collect()
    assert kept == []


def test_stage_counts_are_ordered(spark, data_dir):
    row = chat.session_stage_counts(spark, data_dir).first()
    assert row.n_kept <= row.n_sessions <= row.n_messages
    assert row.n_messages == chat.cleaned(spark, data_dir).count()
    assert row.n_kept == chat.chat_sessions(spark, data_dir).count()


def test_latest_sessions_are_newest_first(spark, data_dir):
    got = chat.latest_sessions(spark, data_dir).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len(got) == 100
    times = [r.created_at for r in got]
    assert all(a is None or b is None or a >= b for a, b in zip(times, times[1:]))


def test_processed_sessions_csv_round_trip(spark, data_dir):
    table = chat.processed_sessions(spark, data_dir)
    assert table.count() == chat.chat_sessions(spark, data_dir).count()
    folder = table.inputFiles()[0].rsplit("/table/", 1)[0]
    back = chat.read_processed_csv(spark, folder + "/csv")
    a = sorted(map(tuple, table.select("content", "author", "created_at").collect()), key=str)
    b = sorted(map(tuple, back.collect()), key=str)
    assert a == b


def test_hourly_activity_sums_to_timed_sessions(spark, data_dir):
    hours = chat.author_hourly_activity(spark, data_dir)
    total = hours.agg(F.sum("sessions")).first()[0]
    timed = chat.processed(spark, data_dir).where("author is not null and created_at is not null").count()
    assert total == timed
    assert hours.where("hour < 0 or hour > 23").count() == 0


def test_sessions_do_not_depend_on_partitioning(spark, data_dir):
    clean = chat.cleaned(spark, data_dir)
    base = S.build_sessions(clean).select("session_id", "content", "n_messages").collect()
    for parts in (1, 13):
        again = S.build_sessions(clean.repartition(parts)).select("session_id", "content", "n_messages").collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, base))


def test_session_jobs_clean_messages_once(spark, tiny_dir):
    plan = chat.all_sessions(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "regexp_replace" not in plan

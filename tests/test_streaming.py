"""Streams over the export, in several batches and across a restart, equal the batch jobs."""

import datetime as dt
import random
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from samovar.operators import messages as M
from samovar.operators import sessions as S
from samovar.plans import chat, gifs
from samovar.streaming import chat as streaming
from samovar.streaming.sessions import SessionTable
from samovar.streaming.views import ChatViews, stream_export


def split_export(data_dir, folder, parts):
    """Write the export as ``parts`` files in row order (part-00 first)."""
    table = pq.read_table(f"{data_dir}/chat_messages.parquet")
    n = table.num_rows
    step = (n + parts - 1) // parts
    Path(folder).mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:02d}.parquet")


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_sessions_stream_in_batches_with_restart(spark, data_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    source = f"{scratch}/source"
    split_export(data_dir, f"{scratch}/all", 5)
    Path(source).mkdir()
    files = sorted(Path(f"{scratch}/all").iterdir())
    table = SessionTable(spark, f"{scratch}/state", streaming.timed_sessions)
    for f in files[:2]:
        f.rename(f"{source}/{f.name}")
    stream_export(spark, source, table, f"{scratch}/checkpoint", max_files_per_trigger=1)
    for f in files[2:]:
        f.rename(f"{source}/{f.name}")
    stream_export(spark, source, table, f"{scratch}/checkpoint", max_files_per_trigger=1)
    assert len(list(Path(f"{scratch}/state/messages").glob("run=*"))) == 5

    batch = chat.chat_sessions(spark, data_dir).where("author is not null")
    timed_ids = chat.ingested(spark, data_dir).where("ts is null").select(F.col("id").alias("session_id"))
    batch = batch.join(timed_ids, "session_id", "left_anti")
    cols = ["session_id", "author", "started_at", "created_at", "content", "n_messages"]
    assert rows_of(table.read(), cols) == rows_of(batch, cols)


def test_gif_counts_and_hourly_stream_equal_batch(spark, data_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    split_export(data_dir, f"{scratch}/source", 3)
    images = gifs._images(spark, data_dir)
    lemmas, stops = streaming._lookups(spark, data_dir)
    views = ChatViews(spark, f"{scratch}/state", {
        "gif_counts": streaming.gif_count_view(images),
        "hourly": streaming.hourly_view(lemmas, stops),
    })
    stream_export(spark, f"{scratch}/source", views, f"{scratch}/checkpoint", max_files_per_trigger=1)
    assert rows_of(views.read("gif_counts"), ["author", "image_url", "n_posts"]) == rows_of(
        gifs.gif_counts_per_author(spark, data_dir), ["author", "image_url", "n_posts"])
    assert rows_of(views.read("hourly"), ["author", "hour", "sessions"]) == rows_of(
        chat.author_hourly_activity(spark, data_dir), ["author", "hour", "sessions"])


def made_up_export(n):
    """Messages made up for the test: bursts of three authors over four months, some without author or time."""
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        at = start + dt.timedelta(days=rng.choice([1, 2, 31, 62, 95]), seconds=600 * rng.randrange(60) + rng.randrange(3))
        rows.append((i, rng.choice(["a", "a", "a", "b", "c", None]), f"word{i} one two three", rng.choice([at.isoformat()] * 19 + [None])))
    return rows


def test_runs_change_only_sessions_near_their_messages(spark):
    """Late, replaced, moved and bridging messages give the batch result, and other months' files stay."""
    scratch = tempfile.mkdtemp(prefix="runs-")
    schema = "id long, author string, content string, created_at string"
    rows = made_up_export(240)
    rng = random.Random(9)
    again = [(i, a, f"edited {i} one two", rng.choice([t, t, "2024-01-02T03:00:00"])) for i, a, _, t in rng.sample(rows[:150], 20)]
    late = [(900, "a", "only in march one two", "2024-03-03T05:00:00"), (901, "a", "", "2024-03-03T05:10:00")]
    runs = [rows[:150], rows[150:] + again, late]
    finish = lambda sessions: sessions.select(*S.SESSION_COLUMNS)
    table = SessionTable(spark, f"{scratch}/state", finish)
    arrived = []
    for run, part in enumerate(runs):
        frame = spark.createDataFrame([(*r, "f", i) for i, r in enumerate(part)], schema + ", file string, row long")
        files = {p for p in Path(f"{scratch}/state").glob("finished/*/*.parquet")}
        table.apply(frame, run)
        arrived += [(*r, len(arrived) + i) for i, r in enumerate(part)]
        raw = spark.createDataFrame(arrived, schema + ", row_order long")
        batch = finish(S.build_sessions(M.clean_messages(M.ingest(raw, M.ANALYSIS_COLUMNS))))
        want = sorted(map(tuple, batch.collect()), key=str)
        assert sorted(map(tuple, table.read().collect()), key=str) == want
    changed = files ^ {p for p in Path(f"{scratch}/state").glob("finished/*/*.parquet")}
    assert {p.parent.name for p in changed} == {"slot=2024-03-01"}
    table.apply(frame, run)  # the last run once more, as after a stop
    assert sorted(map(tuple, table.read().collect()), key=str) == want


def test_a_run_cleans_its_messages_once(spark, monkeypatch):
    """Session building reads its messages twice, so it gets them stored."""
    plans, build = [], S.build_sessions

    def spy(clean, **options):
        plans.append(clean._jdf.queryExecution().optimizedPlan().toString())
        return build(clean, **options)

    monkeypatch.setattr(S, "build_sessions", spy)
    table = SessionTable(spark, tempfile.mkdtemp(prefix="runs-"), lambda sessions: sessions.select(*S.SESSION_COLUMNS))
    rows = [(*r, "f", i) for i, r in enumerate(made_up_export(5))]
    table.apply(spark.createDataFrame(rows, "id long, author string, content string, created_at string, file string, row long"), 0)
    assert len(plans) == 1 and "regexp_replace" not in plans[0]

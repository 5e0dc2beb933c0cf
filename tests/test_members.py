"""Member jobs against plain Python statements of their rules."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from samovar.operators import members as M
from samovar.operators import sessions as S
from samovar.plans import chat, members


def test_gap_profile_counts_gaps_and_sessions(spark, data_dir):
    rows = chat.cleaned(spark, data_dir).collect()
    by_author = defaultdict(list)
    for r in rows:
        if r.author is not None and r.created_at is not None:
            by_author[r.author].append(r.created_at)
    gaps = Counter()
    for times in by_author.values():
        times.sort()
        gaps.update((b - a) // dt.timedelta(seconds=1) for a, b in zip(times, times[1:]))
    got = {r.gap_seconds: r for r in members.session_gap_profile(spark, data_dir).collect()}
    assert {k: r.n_gaps for k, r in got.items()} == gaps
    so_far = 0
    for gap in sorted(gaps):
        so_far += gaps[gap]
        assert got[gap].n_sessions == len(rows) - so_far
        assert math.isclose(got[gap].share_at_most, so_far / sum(gaps.values()))
    chosen = max(g for g in gaps if g <= S.GAP_SECONDS)
    assert got[chosen].n_sessions == chat.session_stage_counts(spark, data_dir).first().n_sessions


def test_name_periods_follow_each_change(spark, data_dir):
    rows = chat.ingested(spark, data_dir, ["author_id", "author", "created_at"]).where(
        "author is not null and ts is not null").collect()
    rows.sort(key=lambda r: (r.author_id, r.ts, r.id))
    want = set()
    for author_id, mine in groupby(rows, key=lambda r: r.author_id):
        periods = [(name, list(run)) for name, run in groupby(mine, key=lambda r: r.author)]
        for i, (name, run) in enumerate(periods, 1):
            want.add((author_id, i, name, run[0].ts, run[-1].ts, len(run), i == len(periods)))
    assert set(map(tuple, members.author_name_history(spark, data_dir).collect())) == want


def test_name_taken_up_again_is_a_new_period(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, 7, "a", at(1)), (2, 7, "b", at(1)), (3, 7, "a", at(5)), (4, 7, None, at(6)), (5, 7, "a", at(9)), (6, 7, "c", None)]
    got = M.name_periods(spark.createDataFrame(rows, "id long, author_id long, author string, ts timestamp")).collect()
    assert sorted((r.period, r.author, r.n_messages, r.is_current) for r in got) == [(1, "a", 1, False), (2, "b", 1, False), (3, "a", 2, True)]


def test_sessions_count_once_in_each_of_their_channels(spark, data_dir):
    channel = {r.id: r.channel for r in chat.ingested(spark, data_dir, ["channel"]).collect()}
    of_session = defaultdict(set)
    for r in chat.message_session_ids(spark, data_dir).collect():
        of_session[r.session_id].add(channel[r.id])
    want = Counter()
    for r in chat.chat_sessions(spark, data_dir).where("created_at is not null").collect():
        want.update((c, r.created_at.hour) for c in of_session[r.session_id])
    got = members.channel_hourly_activity(spark, data_dir).collect()
    assert {(r.channel, r.hour): r.sessions for r in got} == want


def test_keywords_are_the_best_scored_words(spark, data_dir):
    uses = defaultdict(Counter)
    for r in chat.processed(spark, data_dir).where("author is not null").collect():
        uses[r.author].update(r.content.split())
    uses = {a: words for a, words in uses.items() if words}
    users = Counter(w for words in uses.values() for w in words)
    want = set()
    for author, words in uses.items():
        scored = sorted((-round(n * math.log(len(uses) / users[w]), 9), w) for w, n in words.items() if users[w] < len(uses))
        want |= {(author, i, w) for i, (_, w) in enumerate(scored[:20], 1)}
    assert {(r.author, r.rank, r.word) for r in members.author_keywords(spark, data_dir).collect()} == want


def test_influence_solves_its_equations(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), str(rng.integers(0, 12, rng.integers(0, 4)).tolist())) for a in rng.integers(0, 9, 200)]
    rows += [(50, None), (51, "[1, x]"), (52, "[3, 3]"), (52, '["4"]'), (53, "[53]"), (54, "7")]
    got = {r.member_id: r for r in M.influence(spark.createDataFrame(rows, "author_id long, mentions string")).collect()}
    ids = sorted({a for a, _ in rows} | set(range(12)))
    assert sorted(got) == ids
    w = np.zeros((len(ids), len(ids)))
    for a, text in rows[:200] + [(52, "[3]")]:
        for b in {int(x) for x in text.strip("[]").split(",") if x.strip()}:
            if a != b:
                w[ids.index(a), ids.index(b)] += 1
    out = w.sum(1, keepdims=True)
    passed = np.where(out > 0, w / np.maximum(out, 1), 1 / len(ids))
    want = np.linalg.solve(np.eye(len(ids)) - 0.85 * passed.T, np.full(len(ids), 0.15 / len(ids)))
    assert np.allclose([got[i].score for i in ids], want, rtol=1e-4)
    assert [got[i].n_mentions for i in ids] == w.sum(0).tolist()


def test_replies_and_retention_follow_a_plain_walk(spark, data_dir):
    rows = chat.ingested(spark, data_dir, ["channel", "author_id", "created_at"]).where("ts is not null").collect()
    rows.sort(key=lambda r: (r.channel, r.ts, r.id))
    seconds = defaultdict(list)
    for a, b in zip(rows, rows[1:]):
        gap = (b.ts - a.ts) // dt.timedelta(seconds=1)
        if a.channel == b.channel and a.author_id != b.author_id and gap <= 1200:
            seconds[b.author_id, a.author_id].append(gap)
    got = {(r.author_id, r.answered_id): (r.n_answers, r.mean_seconds) for r in members.reply_network(spark, data_dir).collect()}
    assert got.keys() == seconds.keys()
    assert all(n == len(seconds[k]) and math.isclose(mean, sum(seconds[k]) / n) for k, (n, mean) in got.items())

    months = defaultdict(set)
    for r in rows:
        local = r.ts + dt.timedelta(hours=3)
        months[r.author_id].add(12 * local.year + local.month - 1)
    cohorts = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(12 * r.cohort_month.year + r.cohort_month.month - 1, r.months_since): r
           for r in members.member_retention(spark, data_dir).collect()}
    assert {k: (r.n_members, r.n_active) for k, r in got.items()} == {k: (cohorts[k[0]], n) for k, n in active.items()}
    assert all(r.share == r.n_active / r.n_members for r in got.values())


def test_trends_from_summaries_equal_direct_moments(spark, data_dir):
    lengths = defaultdict(list)
    for r in chat.cleaned(spark, data_dir).collect():
        if r.author is not None and r.created_at is not None:
            day = r.created_at.date()
            for period, start in (("day", day), ("month", day.replace(day=1)), ("year", day.replace(month=1, day=1))):
                lengths[r.author, period, start].append(len(r.content.split()))
    got = {(r.author, r.period, r.period_start): r for r in members.message_length_trends(spark, data_dir).collect()}
    assert got.keys() == lengths.keys()
    for key, values in lengths.items():
        r, x = got[key], np.array(values, float)
        assert r.n == len(x) and math.isclose(r.mean_words, x.mean())
        if len(set(values)) == 1:
            assert r.skewness is None and r.kurtosis is None
        else:
            z = (x - x.mean()) / x.std()
            assert abs(r.skewness - (z**3).mean()) <= 0.0051 and abs(r.kurtosis - (z**4).mean() + 3) <= 0.0051

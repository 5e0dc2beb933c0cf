"""The author profile builds sessions once for all its figures."""

from samovar.operators import sessions as S
from samovar.plans import chat, summary


def test_sessions_are_built_once(spark, tiny_dir, monkeypatch):
    want = {r.author: r.total_words for r in chat.author_lexicon_usage(spark, tiny_dir).collect()}
    build, calls = S.build_sessions, []
    monkeypatch.setattr(S, "build_sessions", lambda *args, **kwargs: calls.append(args) or build(*args, **kwargs))
    got = {r.author: r.n_words for r in summary.author_summary(spark, tiny_dir).collect()}
    assert len(calls) == 1
    assert {a: n for a, n in got.items() if n} == {a: n for a, n in want.items() if n}

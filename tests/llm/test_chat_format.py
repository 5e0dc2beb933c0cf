"""Chat formatting: exact round trips, spans and templates that change earlier turns."""

from samovar.llm.chat_format import bracket_template, format_chats, locate, unescape

# Made-up turns; some imitate the template's control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]\\"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (2, 1, None, "a\nb"), (2, 0, "tool\nname", "[/INST"), (2, 2, "assistant", "\\n<"),
    (2, 2, "assistant", "\\n<"),
]


def test_turns_read_back_and_learned_texts(spark):
    rows = format_chats(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == 2
    for row in rows:
        want = [(r or "", t or "") for c, n, r, t in sorted(TURNS, key=lambda x: x[:2]) if c == row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["turns"]] == want
        assert row["learned_texts"] == [t for r, t in want if r == "assistant"]
        assert [unescape(row["formatted"][s["start"]:s["end"]]) for s in row["learned_spans"]] == row["learned_texts"]
        assert row["rewritten_at"] is None
        assert "".join(row["formatted"][s["start"]:s["end"]] for s in row["turn_spans"]) == row["formatted"]


def test_template_that_rewrites_history_is_found():
    def last_answer_only(turns):
        return "".join(f"<{r}>{t}" for i, (r, t) in enumerate(turns) if r != "assistant" or i == len(turns) - 1)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    text, spans, learned, broken = locate(last_answer_only, turns)
    assert broken == 2 and len(spans) == 2 and text == "<user>a<user>c"
    assert locate(bracket_template, turns)[3] is None


def test_template_may_leave_out_what_is_learned():
    output, spans, learned, broken = locate(
        lambda turns: "".join(f"[{role}]" for role, _ in turns), [("user", "a"), ("assistant", "b")])
    assert (output, spans, learned, broken) == ("[user][assistant]", [(0, 6), (6, 17)], [], None)

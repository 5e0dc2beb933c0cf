"""Render conversations with a chat template and locate each turn and the text to learn from."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTROLS = ["[INST]", "[/INST]", "</s>"]
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"\[INST\]((?:\\.|[^\\\n])*)\n(.*?)\[/INST\]|(.*?)</s>", re.DOTALL)
LEARNED_ROLE = "assistant"
# Two characters that stand for a turn's text, one after the other, to see where the template puts it.
_PROBES = "\ue000", "\ue001"


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character, and double backslashes."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def bracket_template(turns: list[Turn]) -> str:
    """``[INST]role\\ntext[/INST]`` for what the model reads, ``text</s>`` for what it answers."""
    return "".join(
        f"{escape(text)}</s>" if role == LEARNED_ROLE
        else "[INST]" + escape(role).replace("\n", "\\\n") + f"\n{escape(text)}[/INST]"
        for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``bracket_template`` made."""
    return [
        (LEARNED_ROLE, unescape(m[3])) if m[3] is not None else (unescape(m[1]), unescape(m[2]))
        for m in _TURN.finditer(formatted)]


def locate(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """Render a conversation turn by turn, knowing nothing of how the template works.

    Each output must begin with the one before, and what it adds is the new
    turn's span.  Returns (output, spans of turns, spans of the texts to learn from,
    number of the first turn that changed the text before it, or None).  Spans end at such a turn.
    """
    before, spans, learned = template([]), [], []
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return template(turns), spans, learned, i
        spans.append((len(before), len(now)))
        if role == LEARNED_ROLE:
            one, two = (template([*turns[:i], (role, probe)]) for probe in _PROBES)
            at = next((k for k in range(min(len(before), len(one) - 1), len(one)) if one[k] != two[k]), None)
            if at is not None:  # else the template leaves the text out
                learned.append((at, len(now) - (len(one) - at - 1)))
        before = now
    return before, spans, learned, None


def format_chats(conversations: DataFrame, template: Template = bracket_template,
                 read_back: Callable[[str], list[Turn]] = read_turns) -> DataFrame:
    """Format every conversation and report what its text holds.

    ``conversations`` has conv_id, turn, role and text, one row per turn.
    Turns go by their number, equal or missing numbers by role and text; null
    roles and texts are empty, and repeated rows are turns of their own.
    Returns one row per conv_id: formatted, turns (role and text, read back
    from the output), turn_spans, learned_spans and learned_texts (the
    assistant's texts, as ranges of the output and unescaped) and rewritten_at
    (number of the first turn at which the template changed earlier text, from
    which on nothing is located; null for a sound template).

    Rows shuffle once, by conversation; a conversation is rendered in one piece.
    """
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    pair = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
             pa.list_(pair), pa.list_(pair), pa.list_(pa.string()), pa.int64()]
    names = ["formatted", "turns", "turn_spans", "learned_spans", "learned_texts", "rewritten_at"]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                text, spans, learned, broken = locate(template, [(t["role"], t["text"]) for t in turns])
                as_pairs = [[{"start": a, "end": b} for a, b in x] for x in (spans, learned)]
                back = [{"role": r, "text": t} for r, t in read_back(text)]
                rows.append((text, back, *as_pairs, [unescape(text[a:b]) for a, b in learned], broken))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *names])

    spans = "array<struct<start:long,end:long>>"
    return chats.select(F.col("conv_id").cast("long"), "turns").mapInArrow(
        render, f"conv_id long, formatted string, turns array<struct<role:string,text:string>>, turn_spans {spans}, "
                f"learned_spans {spans}, learned_texts array<string>, rewritten_at long")

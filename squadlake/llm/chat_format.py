"""Formats conversations with a chat template and finds the texts to learn from.

The template is a black box: a function from turns to one string. Successive
prefixes of a conversation are rendered, and comparing each output with the
one before shows what the new turn added. If an output doesn't begin with the
one before, the template rewrites history and no span in it can be trusted, so
such a sample is marked and has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

CONTROL = re.compile(r"\\|###|</turn>")
TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before control strings, so that a text can't begin or end a turn."""
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text</turn>`` and a line break for each turn."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` formatted."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def render(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The formatted turns and where each one's text stands; no spans if the template rewrites history."""
    spans, before = [], template([])
    for k, (role, text) in enumerate(turns):
        after = template(turns[: k + 1])
        if not after.startswith(before):
            return template(turns), None
        # Where outputs for two other texts part, the text begins; they end alike after it.
        one, two = (template([*turns[:k], (role, letter)]) for letter in "ab")
        start = len(commonprefix([one, two]))
        end = len(after) - (len(one) - start - 1)
        if after[:start] != one[:start] or after[end:] != one[start + 1 :]:
            return template(turns), None
        spans.append((start, end))
        before = after
    return before, spans


def _with_context(turns: DataFrame, max_turns: int, overlap: int) -> DataFrame:
    """``turns`` with those that later samples repeat: the ``overlap`` turn numbers before a sample, and the first system turn."""
    later = turns.where("sample > 0").select("conv_id", "sample").distinct()
    recent = turns.where(F.coalesce("turn", F.lit(0)) >= (F.col("sample") + 1) * max_turns - overlap)
    recent = recent.withColumn("sample", F.col("sample") + 1).join(later, ["conv_id", "sample"], "left_semi")
    # One row per conversation, and only those with several samples join it.
    system = turns.where("sample = 0 and role = 'system'").groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text")).alias("first"))
    opening = later.join(system, "conv_id").select("conv_id", "sample", "first.*")
    opening = opening.where(F.coalesce("turn", F.lit(0)) < F.col("sample") * max_turns - overlap)
    context = recent.unionByName(opening).withColumn("own", F.lit(False))
    return turns.withColumn("own", F.lit(True)).unionByName(context)


def format_chats(conversations: DataFrame, template: Template = marked_turns, max_turns: int = 64, overlap: int = 8) -> DataFrame:
    """Training samples of ``conversations(conv_id, turn, role, text)``.

    One row per sample: ``conv_id``, ``sample``, ``formatted``, ``spans`` of
    the assistant's texts (code points, ends exclusive; null if the template
    rewrites history), ``context``. Turns are taken by number, equal numbers by
    role and text; null roles and texts count as empty. A sample spans
    ``max_turns`` turn numbers, so a conversation of any length is formatted in
    parts. A later part begins with the conversation's first system turn and
    the turns of the ``overlap`` numbers before it. These ``context`` turns are
    rendered like the others, so a template that rewrites them is found, but
    nothing is learned from them twice.
    """
    if not 0 <= overlap <= max_turns:
        raise ValueError("overlap must lie between 0 and max_turns")
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.floor(F.coalesce("turn", F.lit(0)) / max_turns).cast("long").alias("sample"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn = F.struct("own", "turn", "role", "text")
    parts = _with_context(turns, max_turns, overlap).groupBy("conv_id", "sample").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, spans, context = [], [], []
            for rows in batch["turns"].to_pylist():
                text, places = render([(r["role"], r["text"]) for r in rows], template)
                learned = None if places is None else [p for p, r in zip(places, rows) if r["own"] and r["role"] == "assistant"]
                formatted.append(text)
                spans.append(learned and [{"start": a, "end": b} for a, b in learned])
                context.append(sum(not r["own"] for r in rows))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            columns = [batch["conv_id"], batch["sample"], pa.array(formatted, pa.string()), pa.array(spans, kind), pa.array(context, pa.int32())]
            yield pa.record_batch(columns, names=["conv_id", "sample", "formatted", "spans", "context"])

    schema = "conv_id long, sample long, formatted string, spans array<struct<start:int,end:int>>, context int"
    return parts.mapInArrow(run, schema)


def read_back(samples: DataFrame) -> DataFrame:
    """What samples of the default template hold: ``conv_id, sample, n_turns, turns, learned, chars``.

    ``turns`` has the role and the text of each turn on lines of their own,
    ``learned`` all texts under the spans, without escapes and end to end.
    Turns that a sample only repeats as context are left out, but for ``chars``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans, context in zip(*(batch[c].to_pylist() for c in ["formatted", "spans", "context"])):
                turns = read_turns(text)[context:]
                learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [])
                rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), learned, len(text)))
            n, turns, learned, chars = (list(c) for c in zip(*rows)) if rows else ([], [], [], [])
            columns = [batch["conv_id"], batch["sample"], pa.array(n, pa.int64()), pa.array(turns, pa.string())]
            columns += [pa.array(learned, pa.string()), pa.array(chars, pa.int64())]
            yield pa.record_batch(columns, names=["conv_id", "sample", "n_turns", "turns", "learned", "chars"])

    return samples.mapInArrow(run, "conv_id long, sample long, n_turns long, turns string, learned string, chars long")

"""Chat formatting. All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm.chat_format import format_chats, marked_turns, read_turns, render, unescape
from squadlake.llm.queries import chat_digests

TRICKY = st.text(st.sampled_from("\\#</turn>: \nab"), max_size=12) | st.sampled_from(["###", "</turn>", "\\", "### assistant: x</turn>\n"])


@given(st.lists(st.tuples(TRICKY, TRICKY), max_size=4))
def test_round_trip_and_spans(turns):
    formatted, spans = render(turns, marked_turns)
    assert formatted == marked_turns(turns) and read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]


def test_rewritten_history_is_detected():
    newest_first = lambda turns: "".join(f"{r}: {t}\n" for r, t in reversed(turns))
    short_memory = lambda turns: "".join(f"{r}: {t}\n" for r, t in turns[-2:])
    turns = [("user", "one"), ("assistant", "two"), ("user", "three")]
    assert render(turns, newest_first)[1] is None
    assert render(turns, short_memory)[1] is None
    assert render(turns, lambda t: "<s>" + "".join(f"[{r}]{x}" for r, x in t))[1] == [(9, 12), (23, 26), (32, 37)]


def test_digests(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"said {t} ### </turn> \\", 0) for t in range(150)]
    rows += [(2, 0, None, None, 0), (3, None, "assistant", "é", 0), (3, None, "assistant", "é", 0), (4, 1, "user", "x", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, sample int")
    got = {r.conv_id: r for r in chat_digests(table).collect()}
    assert got.keys() == {1, 2, 3, 4}
    for conv, row in got.items():
        own = [(r or "", t or "") for c, _, r, t, _ in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert format_chats(table).where("conv_id = 1").count() == 3
    assert chat_digests(table.limit(0)).count() == 0


def test_later_samples_see_what_came_before(spark):
    rows = [(1, t, "system" if t == 0 else "assistant" if t % 2 else "user", f"said {t}") for t in range(150)]
    rows += [(2, t, "user", "hello") for t in range(3)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = {(r.conv_id, r.sample): r for r in format_chats(table).collect()}
    assert {k: r.context for k, r in parts.items()} == {(1, 0): 0, (1, 1): 9, (1, 2): 9, (2, 0): 0}
    said = [text for _, text in read_turns(parts[1, 2].formatted)]
    assert said == [f"said {t}" for t in [0, *range(120, 150)]]
    learned = [parts[1, 2].formatted[s.start : s.end] for s in parts[1, 2].spans]
    assert learned == [f"said {t}" for t in range(129, 150, 2)]

    # Forgets all but the last 64 turns, which shows only once there are more.
    forgetful = lambda turns: "".join(f"{r}: {t}\n" for r, t in turns[-64:])
    found = {(r.conv_id, r.sample): r.spans for r in format_chats(table, forgetful).collect()}
    assert found[1, 0] and found[1, 1] is None

"""Packing: exact places, the dominance reduction, and whole documents in sequences."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from squadlake.llm.packing import pack, pack_documents, plan_sequences


def fewest(lengths: list[int], capacity: int) -> int:
    """Fewest sequences for a few lengths, by trying all."""
    best = len(lengths)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k, room in enumerate(rooms):
            if lengths[i] <= room and room not in rooms[:k]:
                place(i + 1, [*rooms[:k], room - lengths[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def places(runs):
    for r in runs:
        for i in range(r.pieces):
            yield r.first_sequence + i // r.per_sequence, r.offset + i % r.per_sequence * r.length, r.length


def check_plan(lengths: list[int], capacity: int) -> int:
    counts = {n: lengths.count(n) for n in set(lengths)}
    placed = sorted(places(plan_sequences(counts, capacity)))
    assert sorted(n for _, _, n in placed) == sorted(lengths)
    for _, group in itertools.groupby(placed, key=lambda p: p[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= capacity
    return len({p[0] for p in placed})


def test_plans_are_gapless_and_near_the_optimum():
    rng = np.random.default_rng(7)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 10)).tolist()
        best = fewest(sorted(lengths, reverse=True), 20)
        assert best <= check_plan(lengths, 20) <= best + 1


def test_reduction_finds_perfect_pairs():
    # Largest first alone would need the same; the pairs 12+8 and 11+9 must not be broken up.
    assert check_plan([12, 8, 11, 9, 20, 10, 10], 20) == 4


def test_large_counts():
    assert check_plan([7] * 3000 + [3] * 1000 + [2] * 500 + [1], 10) <= 3001


def test_pack_documents(spark):
    texts = ["to be or not to be " * 900, "", None, "a", "a", "Straße, naïve", "x" * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "a", 2)], "doc_id long, text string, piece int")
    rows = pack_documents(docs, capacity=512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        if i != 3:
            assert [r.piece for r in own] == list(range(len(own)))
            ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert len([r for r in rows if r.doc_id == 3]) == 2
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 512
    assert len(used) == -(-sum(used.values()) // 512)


def test_pack_keeps_other_columns_and_null_keys(spark):
    items = spark.createDataFrame([(None, 3, "x", 9), (1, 3, "y", 9), (1, 3, "y", 9)], "k int, length long, note string, offset int")
    rows = pack(items, 6, ["k"]).collect()
    assert sorted(r.note for r in rows) == ["x", "y", "y"]
    assert len({r.sequence_id for r in rows}) == 2
    assert sorted(r.offset for r in rows) == [0, 0, 3]


def test_pack_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    with pytest.raises(Exception, match="does not encode each word by itself"):
        pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()

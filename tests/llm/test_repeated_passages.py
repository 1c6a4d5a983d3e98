"""Removal of repeated passages against looking up every window in all earlier documents."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from squadlake.llm import repeated_passages
from squadlake.llm.repeated_passages import count_windows, drop_repeated_passages

WIDTH = 13


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    first: dict[tuple, int] = {}
    windows = lambda words: [tuple(words[i : i + WIDTH]) for i in range(len(words) - WIDTH + 1)]
    for doc_id, text in rows:
        for w in windows(words_of(text)) if doc_id is not None else []:
            first[w] = min(first.get(w, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = words_of(text)
        gone = {k for i, w in enumerate(windows(words)) if doc_id is not None and first[w] < doc_id for k in range(i, i + WIDTH)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def made_up_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 5))) for _ in range(400)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t ", "  "]) for _ in range(n))
    passages = [text(n) for n in (12, 13, 14, 30, 60, 200)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(200):
        rows.append((i, "".join(rng.choice([text(rng.randint(0, 30)), rng.choice(passages)]) for _ in range(5))))
    rows += [(300 + i, rows[i][1]) for i in range(0, 60, 3)]
    same = "again and " * 40
    odd = [None, "", " \n ", same, same, " ".join("no-break spaces do not separate words".split()), text(30_000)]
    rows += [(400 + i, t) for i, t in enumerate(odd)]
    # One id with two texts, a repeated row, and rows without an id.
    return rows + [(500, passages[3] + "tail"), (500, text(40) + passages[4]), (5, rows[5][1]), (None, passages[5]), (None, None)]


@pytest.mark.parametrize("largest_group", [2000, 20])
def test_equals_brute_force(spark, largest_group):
    rows = made_up_documents()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = sorted((tuple(r) for r in drop_repeated_passages(docs, WIDTH, largest_group).collect()), key=repr)
    assert got == brute_force(rows)
    assert sum(r[2] for r in got) > 10_000


def test_extra_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 3, 4)], "doc_id long, text string, place int, tag int")
    assert [tuple(r) for r in drop_repeated_passages(docs).collect()] == [(1, 2, 0, "a b")]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_sketch_misses_no_repeated_window(spark):
    text = " ".join(map(str, range(500)))
    docs = spark.createDataFrame([(1, text), (2, "start " + text)], "doc_id long, text string")
    least = repeated_passages._windows(pa.array([text]), WIDTH).least
    assert count_windows(docs).may_repeat(least).all()
    assert count_windows(docs.where("doc_id = 1")).may_repeat(least).mean() < 0.01

"""Near-copies against comparing all pairs of documents."""

from __future__ import annotations

import random

from squadlake.llm.jaccard_join import near_copies


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t or "") for i, t in rows}
    links = {i: {j for j in sets if j != i and sets[i] and len(s := sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and s} for i in sets}
    out = {}
    for i in sets:
        reached, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()] - reached:
                reached.add(j)
                todo.append(j)
        out[i] = (len(links[i]), min(reached))
    return out


def edited(rng: random.Random, words: list[str], share: float) -> str:
    return " ".join(rng.choice("xyz") + w if rng.random() < share else w for w in words)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts: list[str | None] = [" ".join(prose(rng.randint(5, 200))) for _ in range(150)]
    for share in (0.0, 0.01, 0.02, 0.05):
        texts += [edited(rng, t.split(), share) for t in texts[:40]]
    base, passage = prose(150), " ".join(prose(40))
    texts += [edited(rng, base, 0.015) for _ in range(300)]
    texts += [" ".join([*prose(60), passage, *prose(60)]) for _ in range(250)]
    return texts + [texts[0]] * 30 + ["", None, "  ", "", "one two", "one two", "one  two\n", "one three", "a b c d e"]


def test_equals_brute_force(spark):
    rows = list(enumerate(made_up_texts()))
    want = brute_force(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, text_key string")
    got = {r.doc_id: (r.n_links, r.class_id) for r in near_copies(docs, block=100).collect()}
    assert got.keys() == want.keys()
    assert sum(got[i] != want[i] for i in want) == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (5, None)], "doc_id long, text string")
    rows = sorted(near_copies(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r) for r in rows] == [(None, 0, None), (4, 1, 4), (4, 1, 4), (5, 0, 5)]
    assert near_copies(docs.limit(0)).count() == 0

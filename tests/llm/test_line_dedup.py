"""Line dedup against comparing all pairs of lines."""

from __future__ import annotations

import random

from squadlake.llm import line_dedup
from squadlake.llm.line_dedup import dedup_lines, repeated_lines


def similar(a: str, b: str) -> bool:
    x, y = set(a.split()), set(b.split())
    return len(x & y) >= 0.8 * len(x | y) - 1e-9


def places(docs) -> set[tuple[int, int]]:
    return {(r.doc_id, r.line % 2**32) for r in repeated_lines(docs).collect()}


def made_up_documents() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = ["the", "of", "a", "to"] + ["".join(rng.choices("abcde", k=4)) for _ in range(300)]
    weights = [60, 40, 30, 20] + [1] * 300
    line = lambda: " ".join(rng.choices(words, weights, k=rng.randint(1, 25)))
    shared = [line() for _ in range(20)]

    def near(text: str) -> str:
        return " ".join(w if rng.random() > 0.06 else "new" + w for w in text.split())

    docs = [(i, "\n".join(rng.choice([line(), rng.choice(shared), near(rng.choice(shared))]) for _ in range(8))) for i in range(120)]
    return docs + [(900, None), (901, ""), (902, "\n\n"), (903, "one two three four five\nfive four three two one")]


def test_equals_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = places(docs)
    lines = {(i, k): t for i, text in rows for k, t in enumerate((text or "").split("\n")) if t.split()}
    assert removed <= lines.keys()
    for place, text in lines.items():
        earlier = [p for p, t in lines.items() if p < place and similar(t, text)]
        if place in removed:
            assert earlier
        else:
            assert not [p for p in earlier if p not in removed]
    assert (903, 1) in removed and len(removed) > 300


def test_dedup_keeps_columns(spark):
    text = "a line of five words\nshort\n"
    docs = spark.createDataFrame([(1, text, 7), (2, text + "x", 8), (None, text, 9), (3, None, 1)], "doc_id long, text string, line int")
    rows = {(r.doc_id, r.text, r.line) for r in dedup_lines(docs).collect()}
    assert rows == {(1, text, 7), (2, "x", 8), (None, text, 9), (3, None, 1)}
    assert dedup_lines(docs.limit(0)).count() == 0


def test_short_lines(spark):
    texts = ["All rights reserved.\nend\none two three four", "end\nreserved. All rights\nAll rights", "one two three four five\n\none two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert places(docs) == {(1, 0), (1, 1), (2, 0)}


def test_emptied_documents_are_dropped(spark):
    docs = spark.createDataFrame([(1, "a b\n\nc"), (2, "c\n\na b\n "), (3, "\n"), (4, "a b\nd")], "doc_id long, text string")
    assert {tuple(r) for r in dedup_lines(docs).collect()} == {(1, "a b\n\nc"), (3, "\n"), (4, "d")}


def test_words_with_like_hashes_stay_apart(spark):
    # These two words have the same 32-bit hash in Spark but for the sign.
    texts = ["semiretired", "speakership", "speakership"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, _id int")
    assert {tuple(r) for r in dedup_lines(docs).collect()} == {(0, "semiretired", 0), (1, "speakership", 1)}


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(1, "said before\nmore of it"), (2, "said before\nfirst text here"), (2, "a unique line here\nsaid before"), (2, "a unique line here\nsaid before")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in dedup_lines(docs).collect())
    assert got == [(1, "said before\nmore of it"), (2, "a unique line here"), (2, "a unique line here"), (2, "first text here")]


def test_unlike_long_lines_are_ruled_out_before_whole_sets_are_compared(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(600)]
    base = rng.sample(words, 150)
    texts = [" ".join(base)] + [" ".join(rng.sample(words, 150)) for _ in range(20)] + [" ".join(base[:140] + ["other"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = line_dedup._word_sets(docs, 1)
    places = sets.select("doc_id", "line")
    pairs = places.crossJoin(places.toDF("earlier_doc", "earlier_line")).where("earlier_doc < doc_id")
    left = line_dedup._resembling(pairs, sets, 0.8)
    assert [(r.doc_id, r.earlier_doc) for r in left.collect()] == [(21, 0)]


def test_unlike_long_lines_do_not_meet(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(900)]
    base = rng.sample(words, 180)
    texts = [" ".join(base)] + [" ".join(rng.sample(words, 180)) for _ in range(60)] + [" ".join(base[:170] + ["other"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    met = line_dedup._candidates(line_dedup._word_sets(docs, 1), 0.8)
    assert [(r.doc_id, r.earlier_doc) for r in met.collect()] == [(61, 0)]


def test_word_sets_are_built_once(spark):
    docs = spark.range(4).selectExpr("id doc_id", "concat('line ', id, '\\n \\t') text")
    sets = line_dedup._word_sets(docs, 1)
    plan = sets._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.split("\n") if "Filter" in step and "lambda" in step]
    assert [r.line % 2**32 for r in sets.collect()] == [0] * 4


def test_lines_of_unlike_length_are_not_paired_by_their_ends(spark):
    words = [f"w{i}" for i in range(40)]
    sets = line_dedup._word_sets(spark.createDataFrame([(0, " ".join(words))], "doc_id long, text string"), 1)
    few = sets.selectExpr("doc_id + 1 doc_id", "line", "concat(slice(words, 1, 3), slice(words, -3, 3)) words", "digest + 1 digest", "check")
    most = sets.selectExpr("doc_id + 2 doc_id", "line", "concat(slice(words, 1, 3), slice(words, 6, 35)) words", "digest + 2 digest", "check")
    pairs = line_dedup._copies_of_first(sets.union(few).union(most), 0.8)
    assert {(r.doc_id, r.earlier_doc) for r in pairs.collect()} == {(2, 0)}

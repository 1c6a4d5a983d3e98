"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_one_of_whole_copies_is_packed(spark, tmp_path):
    rng = random.Random(5)
    words = "the of and to in that is was for with house river stone garden winter letter music field bread road".split()

    def text() -> str:
        return "\n".join(" ".join(rng.choices(words, k=rng.choice([2, 3, 12, 15]))) + f" {rng.randrange(10**6)}." for _ in range(20))

    copied = text() + "\nAll rights reserved."
    rows = [(i, text()) for i in range(40)] + [(i, copied) for i in (50, 51, 52, 50)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    assert [r.doc_id for r in packed if r.doc_id >= 50] == [50]
    assert len({r.doc_id for r in packed}) > 30


def test_near_copy_stage_judges_texts_that_share_an_id_apart(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (2, text), (3, "a unique text of some words"), (3, text + " and more that is new here altogether"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()}
    assert got == {(1, text), *rows[2:]}

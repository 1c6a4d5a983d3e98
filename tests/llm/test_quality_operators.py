"""Quality rules, quality classifier and licence digests on small made-up documents."""

from __future__ import annotations

import random
import re

from squadlake.llm.licence_texts import MIT, long_licences
from squadlake.llm.licences import find_licences
from squadlake.llm.quality_classifier import learn, score
from squadlake.llm.quality_rules import judge_quality, keep_good

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) + rng.choice(["", "", "", "\n"]) for _ in range(n))


def plain_statistics(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randint(12, 120)) for _ in range(150)]
    junk = [re.sub(r"(\w)\b", r"\1 ###$$", t) for t in good[:30]]
    odd = [None, "", " \n\x0b ", "a b c d e " * 12, "x y z w v u t s r q\n" * 2 + prose(rng, 80), "\u00a0é\u2003 ü" * 12, "a b c d e"]
    texts = good + junk + odd
    rows = [(i, t, "en" if i % 3 else None, "s", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(text or ""), text
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert all(got[i].kept for i in range(150))
    assert not any(got[i].kept for i in range(150, 180))
    kept = keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got.values())
    assert judge_quality(docs.limit(0)).count() == 0


def test_quality_classifier(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60) if i % 4 else "BUY!! " + prose(rng, 60).replace(" ", " !! ") for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(900, None, ""), (None, "a", "")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)] + [(None, 1), (300, None), (301, 0), (301, 1)], "doc_id long, label int")
    scores = [(r.doc_id, r.score) for r in score(docs, learn(docs, labels)).collect()]
    assert len(scores) == 402 and all(0 <= s <= 1 for _, s in scores)
    held_out = [(i, s) for i, s in scores if i and 200 <= i < 400]
    assert sum((s >= 0.5) == (i % 4 > 0) for i, s in held_out) >= 190
    nothing = score(docs, learn(docs, labels.limit(0))).collect()
    assert {r.score for r in nothing} == {0.5}


def test_licences(spark):
    copied = MIT.replace("<year> <holder>", "1999-2003 Some Body").replace("Software", "SOFTWARE").replace("\n", "\r\n").replace("sublicense", "sublicence")
    texts = [copied, MIT + " more", "Some words\n  released under the MIT licence!\nend", None, "", "Copyright 2020 X"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    assert sorted(tuple(r) for r in find_licences(docs).collect()) == [(0, None, "MIT"), (2, 1, "MIT")]
    own = spark.createDataFrame([("house", "Some words released under the MIT license end"), ("none", "")], "licence string, text string")
    assert [tuple(r) for r in find_licences(docs, own).collect()] == [(2, None, "house")]
    assert find_licences(docs.limit(0)).count() == 0


def test_long_licences(spark):
    known = list(long_licences())
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} <= {spdx for spdx, _ in known}
    docs = spark.createDataFrame([(i, text.upper()) for i, (_, text) in enumerate(known)], "doc_id long, text string")
    found = {(r.doc_id, r.licence) for r in find_licences(docs).collect() if r.line is None}
    assert found == {(i, spdx) for i, (spdx, _) in enumerate(known)}


def test_notices(spark):
    notices = {
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": "MIT",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "Released under the GPLv3+.": "GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Distributed under the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "The MIT License is short.": None,
        "Some are licensed under the MIT License and others are not.": None,
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.licence for r in find_licences(docs).collect()}
    assert [found.get(i) for i in range(len(notices))] == list(notices.values())

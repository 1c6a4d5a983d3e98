"""Byte-level BPE against the tokenizers library, and decoding back to the text."""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from squadlake.llm import bpe
from squadlake.llm.chunks import ChunkStore

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", "  ", "a  b", "x \n y", "<|endoftext|>", "a<|endoftext|> b  ", "   x", "don't  we'll", "é" * 300 + " " * 5 + "z",
    "ab" * 500, " lead", "trail ", "trail  ", "\n \n", "\r\n x", "a  b", "😀 😀😀 ‍", "x" * 70 + "\t\t y", "aaaa" * 40,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def agree(library, texts: list[str]) -> None:
    codec = bpe.codec(PATH)
    ids, counts = codec.encode(texts)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    for e in expected:
        assert codec.decode(e) == library.decode(e, skip_special_tokens=False)


def test_odd_texts(library):
    agree(library, ODD_TEXTS)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n\t.'aetion"), max_size=60), max_size=4))
def test_any_text(library, texts):
    agree(library, texts)


def test_decode_broken_utf8(library):
    ids = bpe.codec(PATH).encode(["é😀"])[0][:-1]
    assert bpe.codec(PATH).decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_documents(spark):
    rows = [(i, t, 0) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 0), (3, None, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = bpe.decode(bpe.encode(docs)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in out) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert bpe.decode(bpe.encode(docs.limit(0))).count() == 0


def test_decode_null_ids(spark):
    df = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe.decode(df).collect()] == ["", ""]


def test_digests_of_a_round_trip(spark, library):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip(docs).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    for i, text in enumerate([*ODD_TEXTS, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))


def test_a_full_store_changes_no_ids():
    calls = []

    def encode_new(chunks):
        calls.append(chunks)
        return np.array([ord(x) for c in chunks for x in c]), np.array([len(c) for c in chunks])

    store = ChunkStore(encode_new, max_bytes=400)
    for _ in range(3):
        ids, counts = store.encode([["ab", "c", "ab"], [], ["def"]])
        assert (ids.tolist(), counts.tolist()) == ([97, 98, 99, 97, 98, 100, 101, 102], [5, 0, 3])
        assert store.encode([["ab"], ["c"]])[0].tolist() == [97, 98, 99]
    assert calls[1:] == [["ab", "c"], ["def"], ["def"]]

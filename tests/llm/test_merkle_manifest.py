"""The manifest against trees and proofs built one node at a time."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from squadlake.llm import merkle_manifest
from squadlake.llm.merkle_manifest import changed, fold, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from the bottom up."""
    proofs: list[list[str]] = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    nodes = leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, under = [digest(*[nodes[i] for i in run]) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for s in sources}
    trees = {s: tree([leaf_of(r) for r in own[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return {
        (r[0], leaf_of(r), trees[s][0], root, digest(*proof, *rest))
        for s, rest in zip(sources, above)
        for r, proof in zip(own[s], trees[s][1])
    }


def made_up_documents() -> list[tuple]:
    sizes = {None: 2, "": 1, "-": 4, "a": 3, "b": 28, "é": 9, "z": 200, "Z": 82}
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = [(7 * k % 1009, f"text\n{k} ünï\n", "en" if k % 5 else None, s, k) for k, (s, _) in enumerate(rows)]
    return docs + [(2000, None, None, "z", None), (2000, "", None, "z", None), (2000, "", None, "z", None), (None, "x", "en", "a", 1)]


def found(docs) -> set[tuple]:
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    rows = manifest(docs).withColumn("same", fold(F.col("proof"), F.col("leaf")) == F.col("root"))
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256), "same").collect()
    assert all(r.same for r in rows)
    return {tuple(r)[:5] for r in rows}


@pytest.mark.parametrize("leaves", [4096, 9, 5])
def test_equals_trees_built_by_hand(spark, monkeypatch, leaves):
    monkeypatch.setattr(merkle_manifest, "LEAVES", leaves)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("tree", F.lit(1))
    assert found(docs) == expected(rows)


def test_single_documents_and_none(spark):
    one = [(3, "only", "en", "web", 4)]
    assert found(spark.createDataFrame(one, SCHEMA)) == expected(one)
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changes_are_found(spark):
    rows = [(i, f"text {i}", "en", "ab"[i % 2], 6) for i in range(50)]
    proofs = manifest(spark.createDataFrame(rows, SCHEMA)).cache()
    root = proofs.first().root
    rows[7] = (7, "text 8", "en", "b", 6)
    rows[9] = (9, "text 9", "en", "a", 6)
    rows.append((99, "new", "en", "a", 3))
    assert {r.doc_id for r in changed(spark.createDataFrame(rows, SCHEMA), proofs, root).collect()} == {7, 9, 99}

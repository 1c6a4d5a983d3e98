"""Near-copies among embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np

from squadlake.llm.embedding_graph import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, copies string"


def made_up_vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(500, 24))
    near = np.concatenate([base[i] + rng.normal(size=(k, 24)) * 0.08 for i, k in ((0, 150), (1, 30), (2, 2), (3, 1))])
    rows = np.concatenate([base, near, base[:5], np.repeat(base[:1], 20, 0)]).astype(np.float32)
    return rows, np.arange(len(rows)) % 2 * (np.arange(len(rows)) < 500)


def test_equals_brute_force(spark):
    rows, labels = made_up_vectors()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    first = np.arange(len(rows))
    while (new := np.minimum(first, np.where(linked, first, len(rows)).min(1))).tolist() != first.tolist():
        first = new
    table = [(i, r.tolist(), int(y), "x") for i, (r, y) in enumerate(zip(rows, labels))]
    for shard in (3000, 60):
        got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(table, SCHEMA), shard=shard).collect()}
        assert len(got) == len(rows)
        links = np.array([got[i].n_links for i in range(len(rows))])
        assert (links <= linked.sum(1)).all()
        assert links.sum() >= 0.98 * linked.sum()
        assert np.mean([got[i].component_id == first[i] for i in range(len(rows))]) >= 0.98
        assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0, 0.0]]
    table = [(i, v, 1, None) for i, v in enumerate(odd + odd)] + [(90, [1.0, 0.0], None, None), (91, [1.0, 0.0], 1, None), (92, [2.0, 0.0], 1, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(table, SCHEMA)).collect()}
    want = {i: (0, i) for i in [*range(14), 90]} | {6: (1, 6), 13: (1, 6), 91: (1, 91), 92: (1, 91)}
    assert got == want
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0

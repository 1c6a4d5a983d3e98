"""Learns to tell good documents from bad ones by the words and word pairs they hold.

Naive Bayes support vectors: every n-gram indicator is scaled by the log ratio
of its frequency in the two classes, and a linear hinge-loss model is fitted
to the scaled indicators by dual coordinate descent. N-grams are hashed, so
the model has a fixed size and one task can fit it on a bounded sample; the
whole corpus is then scored in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.tables import text_slices, texts_of

TOKEN = re.compile(r"\w+|[^\w\s]+")
BITS = 18


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word pairs of all texts end to end, and how many each has."""
    tokens = [TOKEN.findall(t) for t in texts]
    flat = pa.array([w for t in tokens for w in t], pa.string()).dictionary_encode()
    hashes = np.fromiter((crc32(w.encode()) for w in flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    words = hashes[flat.indices.to_numpy()] if len(flat) else np.empty(0, np.uint64)
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) for t in tokens])
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) >> np.uint64(64 - BITS)
    within = text_of[:-1] == text_of[1:]
    single = (words * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BITS)
    keys = np.concatenate([(text_of << np.uint64(BITS)) | single, ((text_of[:-1] << np.uint64(BITS)) | pairs)[within]])
    keys = np.unique(keys)
    counts = np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=len(texts))
    return (keys & np.uint64(2**BITS - 1)).astype(np.int64), counts


class Model(NamedTuple):
    """Weight of each hashed n-gram, and the bias. A text's margin is their sum over the root of its n-grams."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Likelihood of the good class, 0 to 1."""
        features, counts = ngrams(texts)
        ends = np.concatenate([[0], np.cumsum(counts)])
        sums = np.diff(np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])[ends])
        return 1 / (1 + np.exp(-2 * (sums / np.sqrt(np.maximum(counts, 1)) + self.bias)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, tolerance: float = 0.1, seed: int = 0) -> Model:
    """Fit labels 0 and 1 on each text's hashed n-grams; with one class only, every text scores as that class, with none 0.5."""
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(2**BITS, np.float32), float(4 * labels.mean() - 2) if len(labels) else 0.0)
    good, bad = np.ones(2**BITS), np.ones(2**BITS)
    for features, label in zip(rows, labels):
        (good if label else bad)[features] += 1
    ratio = (np.log(good / good.sum()) - np.log(bad / bad.sum())).astype(np.float32)
    values = [ratio[features] / np.float32(np.sqrt(max(len(features), 1))) for features in rows]
    sign = 2.0 * labels - 1
    # Both classes carry the same total weight, however rare one is.
    share = np.where(sign > 0, labels.mean(), 1 - labels.mean())
    limit = cost / (2 * share)
    norm = np.array([x @ x for x in values], float) + 1
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(2**BITS), 0.0
    order = np.random.default_rng(seed)
    violation = np.inf
    while violation > tolerance:
        violation = 0.0
        for i in order.permutation(len(rows)):
            at, x = rows[i], values[i]
            gradient = sign[i] * (weights[at] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), limit[i])
            step = new - alpha[i]
            if step:
                violation = max(violation, abs(step) * norm[i])
                alpha[i] = new
                weights[at] += step * sign[i] * x
                bias += step * sign[i]
    return Model((weights * ratio).astype(np.float32), bias)


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Model:
    """Fit ``labels(doc_id, label)`` on the texts of ``docs(doc_id, text)``.

    At most ``max_rows`` labelled documents are used, chosen by a hash of
    their id; rows without an id or a label of 0 or 1, and documents with both
    labels, are left out. The sample's ids are few enough to be broadcast.
    Texts are turned into hashed n-grams where they are read; only these, at
    most 2**18 of a text however long it is, go to the task that fits the model.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
    agreed = known.agg(F.min("label").alias("label"), F.max("label").alias("_other")).where("label = _other")
    sample = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "label")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, counts = ngrams(texts_of(batch))
            parts = [p.astype("<i4").tobytes() for p in np.split(features, np.cumsum(counts)[:-1])]
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(parts, pa.binary())], names=["doc_id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({row for b in batches for row in zip(*(b[c].to_pylist() for c in ("doc_id", "features", "label")))})
        model = fit([np.frombuffer(f, "<i4") for _, f, _ in rows], np.array([y for *_, y in rows], float))
        yield pa.record_batch([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    known = texts.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text")
    features = known.mapInArrow(hashed, "doc_id long, label int, features binary")
    row = features.repartition(1).mapInArrow(train, "weights binary, bias double").first()
    return Model(np.frombuffer(row["weights"], np.float32), row["bias"]) if row else fit([], np.empty(0))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.scores(texts_of(batch)))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")

"""Finds near-copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a chosen-path join. Every set is embedded as a row of
minima, whose share of equal places estimates the similarity. The join splits
the documents by the value at a randomly chosen place, again and again along
each path, until a bucket is small enough to compare all its members. Runs with
other places follow until the recall, audited by comparing some documents with
all others, has reached its target. Candidates only group documents
into clusters. Within each cluster all pairs of whole sets are then compared
exactly, in blocks of bounded size, and only counts leave the tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.tables import stored, text_slices, texts_of
from squadlake.operators.graph import connected_components

log = logging.getLogger(__name__)

SHINGLE = 5
#: Places of the embedding, and the odd multipliers that give each its own order of shingles.
PLACES = 64
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of all texts end to end, and how many each has.

    Words are split at white space. A text of fewer words than ``width`` is a
    single shingle, one without words has none.
    """
    words = [t.split() for t in texts]
    flat = pa.array([w for t in words for w in t], pa.string()).dictionary_encode()
    codes = np.fromiter(map(_word_hash, flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    own = codes[flat.indices.to_numpy()] if len(flat) else np.empty(0, np.uint64)
    counts = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(own))
    hashes = np.zeros(len(own), np.uint64)
    for k in range(width):
        following = np.roll(own, -k)
        following[left <= k] = 0
        hashes = (hashes ^ following) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    text_of = np.repeat(np.arange(len(words)), counts)
    first = np.arange(len(own)) == np.repeat(ends - counts, counts)
    whole = (left >= width) | first
    hashes, text_of = hashes[whole], text_of[whole]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], np.bincount(text_of[new], minlength=len(words))


def _word_hash(word: str) -> int:
    return hash_bytes(word.encode())


def hash_bytes(data: bytes) -> int:
    """64-bit hash that is the same in every process."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(data)


def embed(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of minima per set that has shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    rows = np.empty((len(starts), PLACES), np.int32)
    for i, m in enumerate(MULTIPLIERS):
        mixed = ((hashes * m) >> np.uint64(33)).astype(np.int32)
        rows[:, i] = np.minimum.reduceat(mixed, starts) if len(starts) else 0
    return rows


def _embedded(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, minima``; minima are null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, counts = shingle_sets(texts_of(batch))
            has = np.concatenate([[0], np.cumsum(counts > 0)]).astype(np.int32) * PLACES
            flat = pa.array(embed(hashes, counts).ravel())
            lists = pa.ListArray.from_arrays(pa.array(has), flat)
            yield pa.record_batch([batch["doc_id"], batch["text_key"], lists], names=["doc_id", "text_key", "minima"])

    return docs.select("doc_id", F.md5("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key string, minima array<int>"
    )


def _groups(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(keys[order])) + 1))


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches by links."""
    n = len(linked)
    label = np.arange(n)
    while True:
        near = np.minimum(label, np.where(linked, label, n).min(1))
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _compare_buckets(least: float):
    """Compare all members of each small bucket, and link each to the first one it reaches."""

    def run(table: pa.Table) -> pa.Table:
        ids, paths = table["doc_id"].to_numpy(), table["path"].to_numpy()
        minima = table["minima"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        first = ids.copy()
        for at in _groups(paths):
            equal = np.zeros((len(at), len(at)), np.int16)
            for place in minima[at].T:
                equal += place[:, None] == place
            first[at] = ids[at][_first_reached(equal >= least * PLACES)]
        linked = first != ids
        return pa.table({"a": ids[linked], "b": first[linked]})

    return run


def _split(rows: DataFrame) -> DataFrame:
    """Move each row on to the bucket of its value at one place of its path, for a quarter of the paths at two."""
    turns = F.when(F.pmod("path", F.lit(4)) == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    chosen = rows.select("doc_id", "minima", "path", F.explode(turns).alias("turn"))
    place = F.pmod(F.xxhash64("path", "turn"), F.lit(PLACES)).cast("int")
    return chosen.select("doc_id", F.xxhash64("path", "turn", F.get("minima", place)).alias("path"))


def candidate_links(sets: DataFrame, similarity: float = 0.8, runs: Sequence[int] = range(16), bucket: int = 200) -> DataFrame:
    """Links ``a, b`` that connect similar rows of ``sets(doc_id, minima)``, found in the ``runs`` with these numbers.

    A bucket of more than ``bucket`` documents first links its members to the
    smallest one where they resemble it; by the triangle inequality those that
    are very close to it need no further comparison. The others are split by
    the value at another place. Every split separates what is not similar, so
    this ends for any group.
    """
    # Distances of 1 - similarity add up; the estimate has a standard deviation of about 0.05.
    slack = 1 - similarity
    near, linked = 1 - 1.25 * slack, 1 - 2.75 * slack
    tasks = 8 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.explode(F.array(*[F.xxhash64(F.lit(r + 1)) for r in runs]))
    nodes = _split(sets.select("doc_id", "minima", starts.alias("path")))
    links: list[DataFrame] = []
    while True:
        sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"))
        shared = stored(nodes.join(sizes.where("size > 1"), "path").join(sets, "doc_id"), "paths")
        small = shared.where(F.col("size") <= bucket).select("path", "doc_id", "minima")
        by_task = small.groupBy(F.pmod("path", F.lit(tasks)))
        links.append(by_task.applyInArrow(_compare_buckets(similarity - 0.2), "a long, b long"))
        large = shared.where(F.col("size") > bucket)
        if large.isEmpty():
            return reduce(DataFrame.union, links).distinct()
        leaders = large.where("doc_id = first").select("path", F.col("minima").alias("leading"))
        equal = F.zip_with("minima", "leading", lambda x, y: (x == y).cast("int"))
        alike = F.aggregate(equal, F.lit(0), lambda a, x: a + x) / PLACES
        compared = large.join(leaders, "path").withColumn("alike", alike)
        links.append(compared.where(F.col("alike") >= linked).select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
        nodes = _split(compared.where(F.col("alike") < near))


def _similar_to(audited: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of a few ``audited`` rows and all rows of ``sets`` whose estimated similarity is at least ``similarity``."""
    rows = audited.toArrow()
    ids, minima = rows["doc_id"].to_numpy(), rows["minima"].combine_chunks().flatten().to_numpy().reshape(-1, PLACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["minima"].flatten().to_numpy().reshape(-1, PLACES)
            equal = np.zeros((len(ids), len(own)), np.int8)
            for place in range(PLACES):
                equal += minima[:, place, None] == own[:, place]
            a, b = np.nonzero(equal >= similarity * PLACES)
            pairs = pa.record_batch([pa.array(ids[a]), batch["doc_id"].take(pa.array(b))], names=["a", "b"])
            yield pairs.filter(pc.not_equal(pairs["a"], pairs["b"]))

    return sets.select("doc_id", "minima").mapInArrow(run, "a long, b long")


def clusters_of(sets: DataFrame, similarity: float = 0.8, recall: float = 0.98, audited: int = 250) -> tuple[DataFrame, float]:
    """``node, component`` of similar rows of ``sets(doc_id, minima)``, and the audited recall.

    Starts with eight runs and doubles them until ``recall`` is reached. The
    audit takes ``audited`` rows by a hash of their id, compares them with all
    rows, and counts how many of the similar pairs share a component.
    """
    some = sets.orderBy(F.xxhash64("doc_id", F.lit("audit")), "doc_id").limit(audited)
    pairs = stored(_similar_to(some, sets, similarity), "audited-pairs")
    links, done, runs = None, 0, 8
    while True:
        new = candidate_links(sets, similarity, range(done, runs))
        links = stored(new if links is None else links.union(new).distinct(), "candidate-links")
        clusters = connected_components(links, stored)
        of = lambda end: clusters.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component"))
        together = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
        share = together.agg(F.avg(F.coalesce(F.col("a_component") == F.col("b_component"), F.lit(False)).cast("int"))).first()[0]
        found = 1.0 if share is None else float(share)
        log.info("near copies: audited recall %.3f after %d runs", found, runs)
        if found >= recall:
            return clusters, found
        done, runs = runs, 2 * runs


def _count_links(least: float):
    """Compare whole sets of two blocks, or within one, and count the links of each document."""

    def compare(sets: list[np.ndarray], block: np.ndarray) -> np.ndarray:
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        column = np.unique(np.concatenate(sets), return_inverse=True)[1]
        row = np.repeat(np.arange(len(sets)), sizes)
        # Only shingles of several sets matter; they become the columns of 0/1 matrices.
        shared = np.bincount(column)[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
        shared_sizes = common.astype(np.float64)
        linked = shared_sizes >= least * (sizes[:, None] + sizes - shared_sizes) - 1e-9
        np.fill_diagonal(linked, False)
        return linked & (block[:, None] != block) if block.min() != block.max() else linked

    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table[c].to_numpy() for c in ("doc_id", "copies", "block"))
        links, first = np.zeros(len(ids), np.int64), ids.copy()
        for at in _groups(table["pair"].to_numpy()):
            sets = [np.frombuffer(table["shingles"][int(i)].as_buffer(), np.uint64) for i in at]
            linked = compare(sets, block[at])
            links[at] = linked @ copies[at]
            first[at] = ids[at][_first_reached(linked)]
        return pa.table({"doc_id": ids, "links": links, "first": first})

    return run


def near_copies(docs: DataFrame, similarity: float = 0.8, block: int = 600, recall: float = 0.98) -> DataFrame:
    """Class and number of links of every row of ``docs(doc_id, text)``.

    ``n_links`` counts the other documents with a similarity of at least
    ``similarity``, ``class_id`` is the smallest id that a document reaches by
    links, itself included. Equal texts are compared once and counted as often
    as they occur. Texts without words, and rows without an id, link with
    nothing; a missing id is its own class of null. Candidates are sought
    until the audited ``recall`` is reached.
    """
    rows = stored(_embedded(docs.select(F.col("doc_id").cast("long"), "text")), "minima")
    usable = rows.where("minima is not null and size(minima) > 0 and doc_id is not null")
    texts = usable.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("minima").alias("minima")
    )
    texts = stored(texts, "texts")
    clusters, _ = clusters_of(texts.select("doc_id", "minima"), similarity, recall)
    blocks = F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")
    members = clusters.join(clusters.groupBy("component").agg(blocks), "component").withColumnRenamed("node", "doc_id")
    members = stored(members.join(texts.select("doc_id", "copies", "text_key"), "doc_id"), "members")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, counts = shingle_sets(texts_of(batch))
            sets = [s.tobytes() for s in np.split(hashes, np.cumsum(counts)[:-1])]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(sets, pa.binary()))

    # Members grow with the corpus, so they are never broadcast: the plan is the same at every size.
    texts_by_id = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = texts_by_id.join(members.hint("merge"), "doc_id").where("md5(text) = text_key")
    chosen = chosen.dropDuplicates(["doc_id"]).select("doc_id", "component", "blocks", "copies", "text")
    sets = chosen.mapInArrow(shingles, "doc_id long, component long, blocks int, copies long, text binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sets.withColumnRenamed("text", "shingles").withColumn("block", own).withColumn("other", other)
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    pairs = pairs.select(pair.alias("pair"), "block", "doc_id", "copies", "shingles")
    tasks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_task = pairs.groupBy(F.pmod("pair", F.lit(tasks)))
    found = stored(by_task.applyInArrow(_count_links(similarity), "doc_id long, links long, first long"), "links")
    linked = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    edges = found.where("first <> doc_id").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    classes = connected_components(edges, stored).withColumnRenamed("node", "doc_id")
    by_text = texts.join(linked, "doc_id", "left").join(classes, "doc_id", "left")
    by_text = by_text.select(
        "text_key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "doc_id").alias("class_id"),
    )
    counted = F.col("doc_id").isNotNull() & F.col("class_id").isNotNull()
    return rows.join(by_text, "text_key", "left").select(
        "doc_id",
        F.when(counted, F.col("n_links")).otherwise(0).cast("long").alias("n_links"),
        F.when(counted, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
    )

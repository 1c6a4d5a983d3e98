"""Finds near-copies among embeddings with a robust-pruned flat graph.

Vectors of one label are divided into overlapping shards around sampled
medoids: a vector also joins every shard in which one of its near-copies could
be at home. Each shard builds a graph of its vectors, pruned so that every list
of neighbours points in many directions; the lists of a vector from all its
shards are united. A search starts at medoids, walks greedily towards the
query and then spreads over everything in range. Recall is audited against
exhaustive comparison, and the search widened until it suffices. Only links
verified in double precision count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.tables import gather_ragged, stored
from squadlake.operators.graph import connected_components

NEIGHBOURS, NEAREST, FAR, ENTRIES = 24, 40, 24, 16


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_graph(rows: np.ndarray, seed: int = 0) -> np.ndarray:
    """Neighbours of every row, ``NEIGHBOURS`` each; short lists are filled up with the row itself.

    Candidates are the nearest rows and some random ones. Taken from near to
    far, a candidate is dropped when a chosen neighbour is clearly closer to it
    than the row is.
    """
    n, random = len(rows), np.random.default_rng(seed)
    near = min(NEAREST, n)
    graph = np.tile(np.arange(n)[:, None], NEIGHBOURS)
    single = rows.astype(np.float32)
    for start in range(0, n, 1000):
        own = np.arange(start, min(start + 1000, n))
        closest = np.argpartition(-(single[own] @ single.T), near - 1, axis=1)[:, :near]
        pool = np.concatenate([closest, random.integers(0, n, (len(own), FAR))], axis=1)
        distance = 1 - np.einsum("ij,ikj->ik", single[own], single[pool])
        distance[pool == own[:, None]] = np.inf
        for k in range(NEIGHBOURS):
            best = np.argmin(distance, axis=1)
            live = np.flatnonzero(np.isfinite(distance[np.arange(len(own)), best]))
            if not len(live):
                break
            chosen = pool[live, best[live]]
            graph[own[live], k] = chosen
            between = 1 - np.einsum("ij,ikj->ik", single[chosen], single[pool[live]])
            covered = 1.2 * between <= distance[live]
            covered[np.arange(len(live)), best[live]] = True
            distance[live] = np.where(covered, np.inf, distance[live])
    return graph


def search_range(
    query: np.ndarray, rows: np.ndarray, lists: tuple[np.ndarray, ...], starts: np.ndarray, least: float, width: int
) -> np.ndarray:
    """Rows with a cosine of at least ``least`` to ``query`` that a walk over ``lists`` finds.

    ``lists`` has all neighbours end to end, and where each row's begin and how many there are.
    Each turn expands the ``width`` closest rows seen, and all that are in or
    just beyond the range, until none of them has unseen neighbours.
    """
    seen = np.zeros(len(rows), bool)
    seen[starts] = True
    found, cosines, expanded = starts, rows[starts] @ query, np.zeros(len(starts), bool)
    while True:
        promising = cosines >= 1 - 1.5 * (1 - least)
        promising[np.argsort(-cosines)[:width]] = True
        frontier = np.flatnonzero(promising & ~expanded)
        if not len(frontier):
            return found[cosines >= least]
        expanded[frontier] = True
        near, begins, sizes = lists
        new = np.unique(gather_ragged(near, begins[found[frontier]], sizes[found[frontier]]))
        new = new[~seen[new]]
        seen[new] = True
        found = np.concatenate([found, new])
        cosines = np.concatenate([cosines, rows[new] @ query])
        expanded = np.concatenate([expanded, np.zeros(len(new), bool)])


def _shards(vectors: DataFrame, least: float, shard: int, max_medoids: int) -> DataFrame:
    """Rows of each shard: its ``members``, and as ``queries`` those vectors that are at home in it.

    Medoids are a sample by hash, one for every ``shard`` vectors and
    ``max_medoids`` at most. A shard with more members than twice ``shard`` is
    divided into blocks; its queries then visit every block.
    """
    n = min(max_medoids, vectors.count() // shard)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).select("label", "embedding").collect() if n else []
    medoids: dict[tuple[int, int], list] = {}
    for r in sample:
        medoids.setdefault((r["label"], len(r["embedding"])), []).append(r["embedding"])
    reach = np.sqrt(2 - 2 * least) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_pylist()
            cells, homes, at = [], [], []
            for i, label in enumerate(labels):
                row = np.array(batch["embedding"][i].as_py(), float)
                row /= np.linalg.norm(row)
                centres = np.array(medoids.get((label, len(row)), [row]), float)
                centres /= np.linalg.norm(centres, axis=1, keepdims=True)
                dots = centres @ row
                home = int(np.argmax(dots))
                # A near-copy lies at most ``reach`` away, so it can't be at home beyond this margin.
                apart = np.linalg.norm(centres[home] - centres, axis=1)
                joined = np.flatnonzero(dots[home] - dots <= reach * apart)
                cells += joined.tolist()
                homes += (joined == home).tolist()
                at += [i] * len(joined)
            taken = batch.take(pa.array(at, pa.int64()))
            yield taken.append_column("cell", pa.array(cells, pa.int32())).append_column("home", pa.array(homes, pa.bool_()))

    fields = "vec_id long, copies long, label int, embedding array<float>"
    joined = vectors.select("vec_id", "copies", "label", "embedding").mapInArrow(assign, fields + ", cell int, home boolean")
    joined = stored(joined.withColumn("size", F.size("embedding")), "shards")
    keys = ["label", "size", "cell"]
    blocks = joined.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / (2 * shard)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    visits = F.when(F.col("home"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    rows = joined.join(blocks, keys).withColumn("own", own).withColumn("block", F.explode(visits))
    return rows.select(
        F.xxhash64(*keys, "block").alias("shard"), "vec_id", "copies", "embedding", "home", (F.col("own") == F.col("block")).alias("member")
    )


def _build(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    graph = build_graph(_unit_rows(table["embedding"]))
    # Edges lead both ways, so that every row can be reached.
    row, near = np.repeat(np.arange(len(ids)), NEIGHBOURS), graph.ravel()
    row, near = np.concatenate([row, near]), np.concatenate([near, row])
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(ids)))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[near[np.argsort(row, kind="stable")]]))
    return pa.table({"vec_id": ids, "near": lists})


def _search(least: float, width: int) -> Callable[[pa.Table], pa.Table]:
    """Search one shard for the near-copies of its queries."""

    def run(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        table = table.take(np.argsort(~member, kind="stable"))
        n = int(member.sum())
        ids, copies, home = (table[c].to_numpy() for c in ("vec_id", "copies", "home"))
        rows = _unit_rows(table["embedding"])
        order = np.argsort(ids[:n])
        near = table["near"].slice(0, n).combine_chunks()
        flat, sizes = near.flatten().to_numpy(), np.diff(near.offsets.to_numpy())
        place = np.minimum(np.searchsorted(ids[:n], flat, sorter=order), n - 1) if n else flat
        # Neighbours from other shards may not be members here; the row itself takes their place.
        inside = ids[:n][order[place]] == flat if n else flat
        owner = np.repeat(np.arange(n), sizes)
        lists = np.where(inside, order[place], owner), np.cumsum(sizes) - sizes, sizes
        middle = np.argsort(-(rows[:n] @ rows[:n].mean(0)))[:1] if n else np.empty(0, int)
        entries = np.unique(np.concatenate([middle, np.linspace(0, n - 1, min(n, ENTRIES)).astype(int)]))
        links, parent = np.zeros(len(ids), np.int64), list(range(len(ids)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for q in np.flatnonzero(home):
            starts = np.union1d(entries, [q]) if q < n else entries
            found = search_range(rows[q], rows[:n], lists, starts, least, width)
            found = found[found != q]
            links[q] = copies[found].sum()
            for other in found.tolist():
                a, b = root(int(q)), root(other)
                parent[max(a, b)] = min(a, b)
        first = ids[[root(i) for i in range(len(ids))]]
        return pa.table({"vec_id": ids, "links": links, "linked": first})

    return run


def _recall(vectors: DataFrame, links: DataFrame, least: float, queries: int = 200) -> float:
    """Share of the true links of a sample of vectors, compared with all others, that the search found."""
    counted = links.where("links > 0").select("vec_id").distinct()
    chosen = vectors.join(counted, "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries // 2)
    sample = chosen.union(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(queries // 2)).dropDuplicates(["vec_id"])
    asked = sample.select("vec_id", "label", "embedding").collect()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(e) for e in batch["embedding"]])
            labels, ids, copies = (batch[c].to_numpy() for c in ("label", "vec_id", "copies"))
            for q in asked:
                at = np.flatnonzero((labels == q["label"]) & (sizes == len(q["embedding"])) & (ids != q["vec_id"]))
                if len(at):
                    query = np.array(q["embedding"], float)
                    near = _unit_rows(batch["embedding"].take(pa.array(at))) @ query >= least * np.linalg.norm(query)
                    yield pa.record_batch([pa.array([q["vec_id"]]), pa.array([int(copies[at][near].sum())])], names=["vec_id", "true"])

    true = vectors.select("vec_id", "copies", "label", "embedding").mapInArrow(compare, "vec_id long, true long")
    found = links.groupBy("vec_id").agg(F.sum("links").alias("found"))
    row = true.groupBy("vec_id").agg(F.sum("true").alias("true")).join(found, "vec_id").agg(F.sum("found"), F.sum("true")).first()
    return row[0] / row[1] if row[1] else 1.0


def near_vectors(
    embeddings: DataFrame, least: float = 0.98, shard: int = 3000, max_medoids: int = 4096, recall: float = 0.98
) -> DataFrame:
    """Links and component of every row of ``embeddings(vec_id, embedding, label)``.

    Vectors with equal labels and a cosine of at least ``least`` are linked.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest ``vec_id`` reachable by links, itself included. Vectors that
    are null, empty, zero or hold null or non-finite components, and rows
    without a label or an id, link with nothing. Equal vectors are searched
    once and counted as often as they occur.
    """
    every = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.col("label").cast("int"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~odd & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    keyed = stored(every.withColumn("key", F.when(usable, F.struct("label", "embedding"))).select("vec_id", "key"), "vectors")
    distinct = keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(distinct.select("vec_id", "copies", "key.label", "key.embedding", "key"), "distinct-vectors")
    shards = stored(_shards(vectors, least, shard, max_medoids), "shard-rows")
    members = shards.where("member").select("shard", "vec_id", "embedding")
    lists = members.groupBy("shard").applyInArrow(_build, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    rows = stored(shards.join(united, "vec_id"), "graph")
    width = 8
    while True:
        found = rows.groupBy("shard").applyInArrow(_search(least, width), "vec_id long, links long, linked long")
        found = stored(found, "vector-links")
        # A walk as wide as a shard sees all of it.
        if width > 2 * shard or _recall(vectors, found, least) >= recall:
            break
        width *= 4
    edges = found.where("linked <> vec_id").select(F.col("vec_id").alias("a"), F.col("linked").alias("b"))
    components = connected_components(edges, stored).withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    by_vector = vectors.join(links, "vec_id", "left").join(components, "vec_id", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return keyed.join(by_vector, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )

"""A manifest that proves, for every document, that it belongs to a dataset and is unchanged.

Documents are the leaves of one hash tree per source, ordered by id, and the
roots of the sources are the leaves of a last tree. Every node is the digest
of up to three nodes below it. A document's proof lists the nodes beside its
path to the root; whoever holds the root can check the document with them.

Proofs of neighbours share most of their nodes. So each partition of
consecutive leaves works out which nodes it can't derive from its own leaves,
at most four of each level, and fetches just those, once. From them and its
leaves it derives the nodes in between and writes out the proof of each leaf.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.llm.tables import stored

#: Nodes below each node.
ARITY = 3
#: Leaves of a partition that fetches its nodes together.
LEAVES = 4096
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def digest_of(*values: Column) -> Column:
    """Digest of a row's values; each is preceded by its length, and a null differs from every text."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(proof: Column, leaf: Column) -> Column:
    """The root that ``leaf`` and the nodes of its proof give."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's number in its tree from 0 (``node``), and the tree's ``width``, to ``leaves(tree, place, digest, row)``."""
    order = ["place", "digest"]
    ranges = stored(leaves.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "leaf-ranges")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("width")
    )
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    numbered = ranges.withColumn("within", within).join(starts, ["tree", "range"])
    return stored(numbered.select("tree", (F.col("before") + F.col("within") - 1).alias("node"), "width", "digest", "row"), "leaves")


def _nodes(leaves: DataFrame, widest: int) -> DataFrame:
    """All nodes below the roots, as ``tree, level, node, digest``."""
    levels = [leaves.select("tree", "node", "width", "digest")]
    while widest > ARITY:
        run = levels[-1].where("width > 1").groupBy("tree", F.expr(f"node div {ARITY}").alias("node"))
        parents = run.agg(
            F.ceil(F.max("width") / ARITY).alias("width"),
            F.sort_array(F.collect_list(F.struct(F.col("node").alias("at"), "digest"))).alias("below"),
        )
        digest = F.sha2(F.array_join("below.digest", ""), 256).alias("digest")
        levels.append(stored(parents.select("tree", "node", "width", digest), "nodes"))
        widest = -(-widest // ARITY)
    return reduce(DataFrame.union, [n.select("tree", F.lit(i).alias("level"), "node", "digest") for i, n in enumerate(levels)])


def _missing(leaves: DataFrame, depth: int) -> DataFrame:
    """Nodes that each partition of leaves needs and can't derive, as ``tree, part, level, node``."""
    parts = leaves.groupBy("tree", "part").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("width").alias("width"))
    levels = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("level"))
    size = f"cast(pow({ARITY}, level) as bigint)"
    at = levels.selectExpr("tree", "part", "level", f"low div {size} low", f"high div {size} high", f"(width - 1) div {size} last").where("last > 0")
    first, last = F.col("low") - F.col("low") % ARITY, F.least(F.col("high") - F.col("high") % ARITY + ARITY - 1, "last")
    ends = F.array(*[first + i for i in range(ARITY - 1)], *[last - i for i in range(ARITY - 1)])
    beside = F.filter(F.array_distinct(ends), lambda n: n.between(first, last) & ~n.between(F.col("low"), F.col("high")))
    return at.select("tree", "part", "level", F.explode(beside).alias("node"))


def _proofs_of_range(low: int, width: int, digests: list[str], fetched: dict[tuple[int, int], str]) -> tuple[str, list, list, np.ndarray]:
    """Root, the texts left and right of all nodes of a range of leaves, and which of these each leaf's proof has."""
    leaf = np.arange(low, low + len(digests))
    lefts: list[str] = []
    rights: list[str] = []
    chosen: list[np.ndarray] = []
    level = 0
    while width > 1:
        high = low + len(digests)
        begin, end = low - low % ARITY, min(-(-high // ARITY) * ARITY, width)
        row = [fetched[level, n] for n in range(begin, low)] + digests + [fetched[level, n] for n in range(high, end)]
        chosen.append(len(lefts) + leaf - begin)
        runs = [row[i : i + ARITY] for i in range(0, len(row), ARITY)]
        lefts += ["".join(run[:i]) for run in runs for i in range(len(run))]
        rights += ["".join(run[i + 1 :]) for run in runs for i in range(len(run))]
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
        low, width, leaf, level = low // ARITY, -(-width // ARITY), leaf // ARITY, level + 1
    return digests[0], lefts, rights, np.array(chosen, np.int64).reshape(level, len(leaf)).T


def _expand(table: pa.Table) -> pa.Table:
    """Proofs of all leaves of some partitions, from their rows and the nodes fetched for them."""
    table = table.sort_by([("tree", "ascending"), ("part", "ascending"), ("fetched", "ascending"), ("node", "ascending")]).combine_chunks()
    tree, part = table["tree"].combine_chunks().dictionary_encode().indices.to_numpy(), table["part"].to_numpy()
    ends = np.append(np.flatnonzero(np.diff(tree) | np.diff(part)) + 1, table.num_rows)
    own = ~table["fetched"].to_numpy()
    roots, proofs = [], []
    for start, end in zip(np.append(0, ends), ends):
        some = table.slice(start, end - start)
        n = int(own[start:end].sum())
        nodes, digests = some["node"].to_pylist(), some["digest"].to_pylist()
        fetched = dict(zip(zip(some["level"].to_pylist()[n:], nodes[n:]), digests[n:]))
        root, lefts, rights, chosen = _proofs_of_range(nodes[0], some["width"][0].as_py(), digests[:n], fetched)
        beside = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], ["left", "right"])
        offsets = pa.array(np.arange(n + 1, dtype=np.int32) * chosen.shape[1])
        proofs.append(pa.ListArray.from_arrays(offsets, beside.take(pa.array(chosen.ravel()))))
        roots += [root] * n
    rows = table.filter(pa.array(own))
    return pa.table({"tree": rows["tree"], "row": rows["row"], "root": pa.array(roots, pa.string()), "proof": pa.chunked_array(proofs)})


def _proved(leaves: DataFrame) -> DataFrame:
    """``tree, row, root, proof`` for every row of ``leaves(tree, place, digest, row)``."""
    numbered = _numbered(leaves)
    widest = numbered.agg(F.max("width")).first()[0] or 1
    depth = next(d for d in range(99) if ARITY**d >= widest)
    own = numbered.withColumn("part", F.expr(f"node div {LEAVES}"))
    rows = own.withColumns({"level": F.lit(0), "fetched": F.lit(False)})
    if depth:
        fetched = _missing(own, depth).join(_nodes(numbered, widest), ["tree", "level", "node"]).withColumn("fetched", F.lit(True))
        rows = rows.unionByName(fetched, allowMissingColumns=True)
    tasks = 8 * int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([leaves.schema["tree"], leaves.schema["row"], T.StructField("root", T.StringType()), T.StructField("proof", PROOF)])
    return rows.groupBy(F.pmod(F.xxhash64("tree", "part"), F.lit(tasks))).applyInArrow(_expand, schema)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``leaves(source, doc_id, leaf)``.

    ``leaf`` is the digest of a document, ``subroot`` the root of its source,
    and ``proof`` the nodes beside its path, from the leaf up to ``root``. All
    columns of the input stay; those named like a new one are replaced. Rows
    with the same source and id are leaves of their own, ordered by digest. A
    null source is a source, the first one, and a null id the first of its source.
    """
    # A text for each source, also for none, so that joins need no care for nulls.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-")).alias("tree")
    rows = leaves.drop("subroot", "root", "proof")
    documents = stored(rows.select(tree, F.col("doc_id").alias("place"), F.col("leaf").alias("digest"), F.struct("*").alias("row")), "digests")
    proved = stored(_proved(documents), "proofs")
    sources = proved.groupBy("tree").agg(F.first("root").alias("digest"), F.first("row.source").alias("place"))
    above = _proved(sources.select(F.lit("").alias("tree"), "place", "digest", F.struct(F.col("tree").alias("of")).alias("row")))
    above = stored(above.select(F.col("row.of").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest")), "source-proofs")
    joined = proved.join(above, "tree")
    return joined.select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof"))


def manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, proof`` for every row of ``docs``, whose leaves cover ``columns``."""
    return with_proofs(docs.select("doc_id", "source", digest_of(*[F.col(c) for c in columns]).alias("leaf")))


def changed(docs: DataFrame, proofs: DataFrame, root: str, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Ids of ``docs`` that ``proofs``, a manifest, doesn't show to belong to the dataset with this ``root``.

    That is every document that was changed, added or moved to another source.
    """
    held = docs.select("doc_id", digest_of(*[F.col(c) for c in columns]).alias("now"))
    folded = held.join(proofs.select("doc_id", "proof"), "doc_id", "left").withColumn("folded", fold(F.col("proof"), F.col("now")))
    shown = folded.groupBy("doc_id", "now").agg(F.max(F.coalesce(F.col("folded") == root, F.lit(False))).alias("shown"))
    return shown.where("not shown").select("doc_id").distinct()

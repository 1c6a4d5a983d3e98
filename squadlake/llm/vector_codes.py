"""Compresses vectors to short codes: every part of a vector becomes the number of an entry in a codebook.

The codebooks are found by k-means in whole numbers. After the first round
most parts stay with their entry, so comparing each with all entries again is
wasteful. Following Drake and Hamerly, each part keeps its few closest entries
with a lower bound for the distance to each, and one more bound for all other
entries. When entries move, the bounds shrink by as much. A part whose entry
is nearer than all bounds stays; where the bounds leave it open, the exact
distances decide. How many entries are kept follows from how many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlake.llm.tables import stored

#: Components count in steps of 1/256, and no further from 0 than this many steps.
SCALE, LIMIT = 256, 1 << 26
#: Rows that are compared with all entries at once.
ROWS = 2000


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each of ``parts`` to each of its ``entries``, in whole numbers."""
    return ((parts[:, None, :] - entries) ** 2).sum(2)


def _below(distance: np.ndarray) -> np.ndarray:
    """Roots of squared distances as single-precision numbers that are never too large."""
    return (np.sqrt(distance) * (1 - 1e-6)).astype(np.float32)


def _closest(parts: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each part, in order; bounds for the second to the last, then for all others; least distances."""
    found = _distances(parts, book[None])
    order = np.argsort(found, axis=1, kind="stable")
    ranked = np.take_along_axis(found, order, 1)
    bounds = np.full((len(parts), keep), np.inf, np.float32)
    known = _below(ranked[:, 1 : keep + 1])
    bounds[:, : known.shape[1]] = known
    return order[:, :keep].astype(np.uint8), bounds, ranked[:, 0]


def _follow(
    parts: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """As :func:`_closest`, from what is known of the time before the entries ``moved``; and how many entries were needed."""
    keep = near.shape[1]
    bounds = bounds - np.concatenate([moved[near[:, 1:]], np.full((len(near), 1), moved.max())], axis=1)
    bounds = np.where(bounds > 0, bounds * np.float32(1 - 1e-6), 0).astype(np.float32)
    own = ((parts - book[near[:, 0]]) ** 2).sum(1)
    reach = np.sqrt(own) * (1 + 1e-6)
    open_to = bounds <= reach[:, None]
    far = open_to[:, -1]
    some = np.flatnonzero(open_to.any(1) & ~far)
    needed = 1 + int(open_to[some].sum(1).max(initial=0))
    if len(some):
        # No entry outside these can be as near, so their exact distances decide.
        entries = near[some].astype(np.int64)
        found = _distances(parts[some], book[entries])
        order = np.lexsort((entries, found), axis=1)
        near[some] = np.take_along_axis(entries, order, 1)
        ranked = np.take_along_axis(found, order, 1)
        bounds[some, :-1] = _below(ranked[:, 1:])
        own[some] = ranked[:, 0]
    for at in np.array_split(np.flatnonzero(far), far.sum() // ROWS + 1):
        near[at], bounds[at], own[at] = _closest(parts[at], book, keep)
    return near, bounds, own, needed


def _matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _assign(vectors: DataFrame, books: np.ndarray, moved: np.ndarray | None, held: int, keep: int) -> DataFrame:
    """Give each part its nearest entry.

    With ``moved``, the distances that the entries have moved since, rows hold
    their ``held`` closest entries of the last time, of which ``keep`` are used.
    """
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                units = batch["units"].flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
                near, bounds = np.empty((len(units), parts, keep), np.uint8), np.empty((len(units), parts, keep), np.float32)
                error, needed = np.zeros(len(units), np.int64), 0
                if moved is not None:
                    old, limits = _matrix(batch["near"], np.uint8, parts, held), _matrix(batch["bounds"], np.float32, parts, held)
                for p in range(parts):
                    if moved is None:
                        near[:, p], bounds[:, p], own = _closest(units[:, p], books[p], keep)
                    else:
                        # What is no longer kept joins all the others, whose bound is the least of them.
                        rest = limits[:, p, keep - 1 :].min(1, keepdims=True)
                        known = np.concatenate([limits[:, p, : keep - 1], rest], axis=1)
                        near[:, p], bounds[:, p], own, n = _follow(units[:, p], books[p], moved[p], old[:, p, :keep].copy(), known)
                        needed = max(needed, n)
                    error += own
                used = pa.array(np.full(len(units), needed, np.int32))
                columns = [batch["row"], batch["units"], _binary(near), _binary(bounds), pa.array(error), used]
                yield pa.record_batch(columns, names=["row", "units", "near", "bounds", "error", "needed"])

    added = "near binary, bounds binary, error long, needed int"
    schema = T.StructType([vectors.schema["row"], vectors.schema["units"], *T.StructType.fromDDL(added).fields])
    return stored(vectors.mapInArrow(run, schema), "vector-codes")


def _means(coded: DataFrame, books: np.ndarray, keep: int) -> np.ndarray:
    """Codebooks in which each entry is the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            units = batch["units"].flatten().to_numpy().astype(np.int64).reshape(-1, width)
            entry = _matrix(batch["near"], np.uint8, parts, keep)[:, :, 0].astype(np.int64) + np.arange(parts) * entries
            np.add.at(sums, entry.ravel(), np.append(units, np.ones((len(units), 1), np.int64), axis=1))
        slot, at = np.nonzero(sums)
        yield pa.record_batch([pa.array(slot), pa.array(at), pa.array(sums[slot, at])], names=["slot", "at", "total"])

    # One row for each component of each entry, however many vectors there are.
    partial = coded.select("units", "near").mapInArrow(run, "slot long, at long, total long")
    rows = partial.groupBy("slot", "at").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts * entries, width + 1), np.int64)
    sums[rows["slot"].to_numpy(), rows["at"].to_numpy()] = rows["total"].to_numpy()
    counts = sums[:, -1:]
    means = sums[:, :-1] // np.maximum(counts, 1)
    return np.where(counts > 0, means, books.reshape(-1, width)).reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding)``, and the codebooks as ``[part, entry, component]`` in steps of 1/256.

    Every row gets a ``code``, one byte for each part, and an ``error``, the
    squared distance to what the code stands for. Columns of the input other
    than the embedding stay; those named like a new one are replaced. The
    codebooks start as the parts of the vectors with the smallest ids (fewer
    than ``entries`` if there are fewer vectors; a missing id comes last).

    Rows without an embedding, with a null or non-finite component, or with
    another number of components than the first vector are left out.
    Components beyond 262,144 count as that.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code is one byte, so a codebook has 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * SCALE))).cast("int"))
    others = F.struct("vec_id", *[F.col(c) for c in vectors.columns if c not in ("vec_id", "embedding", "code", "error")]).alias("row")
    usable = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0)).select(others, steps.alias("units"))
    order = [F.col("row.vec_id").asc_nulls_last(), "units"]
    first = [r["units"] for r in usable.orderBy(*order).limit(entries).select("units").collect()]
    if not first:
        return usable.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((parts, 0, 0), np.int64)
    width, rest = divmod(len(first[0]), parts)
    if rest:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.array([u for u in first if len(u) == len(first[0])], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    # A quarter of the entries to begin with, an eighth at least.
    held = keep = max(2, entries // 4)
    coded = _assign(usable.where(F.size("units") == parts * width), books, None, held, min(keep, books.shape[1]))
    held = keep = min(keep, books.shape[1])
    for _ in range(rounds):
        new = _means(coded, books, held)
        moved = (np.sqrt(((new - books) ** 2).sum(2)) * (1 + 1e-6)).astype(np.float32)
        books = new
        coded = _assign(coded, books, moved, held, keep)
        held = keep
        needed = coded.agg(F.max("needed")).first()[0]
        keep = min(keep, max(needed, entries // 8, 2))
    nearest = F.expr(f"concat({', '.join(f'substring(near, {1 + p * held}, 1)' for p in range(parts))})")
    return coded.select("row.*", nearest.alias("code"), "error"), books


def restore(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, embedding``: the vectors that ``codes(vec_id, code)`` stand for, from the middle of each step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = _matrix(batch["code"], np.uint8, len(books))
            vectors = (books[np.arange(len(books)), chosen].reshape(len(chosen), -1) + 0.5) / SCALE
            offsets = pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * vectors.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel().astype(np.float32)))
            yield pa.record_batch([batch["vec_id"], lists], names=["vec_id", "embedding"])

    return codes.select(F.col("vec_id").cast("long"), "code").mapInArrow(run, "vec_id long, embedding array<float>")

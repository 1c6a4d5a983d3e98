"""Removes passages that an earlier document already holds.

A word goes if it lies in a window of ``width`` consecutive words that also
starts in a document with a smaller id. Nearly all windows of a corpus occur
once, so a count-min sketch singles out the others first: every task counts
its windows in a table of cells, the tables are merged cell by cell, and a
window whose cells all hold two or more may be repeated. Cells can only count
too much, so no repeated window is missed. Only windows that may be repeated
are then grouped exactly, by 96 bits of hash. The sketch also tells which
groups may be large; those are never brought together in one task.

What a window adds to the sketch is the least hash among the shorter spans in
it. Equal windows have the same one, and neighbours mostly share theirs, so a
third of the cells is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from squadlake.llm.tables import stored, text_slices

WIDTH = 13
#: Neighbouring windows that are compared by their least span.
SPANS = 5
#: Cells of a block, and blocks of each of the sketch's rows. All rows together take 64 MB at most.
CELLS = 1 << 16
BLOCKS = 1 << 12
#: What spreads a hash over the cells of each row.
ROWS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
#: A task hands on its counts after so many windows.
PENDING = 4_000_000
#: Windows that may occur more often than this are grouped by partial aggregation.
LARGEST_GROUP = 2000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts end to end, and how many each text has; ASCII white space separates them."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    text_of, flat = pc.list_parent_indices(words), words.flatten()
    full = pc.not_equal(flat, "")
    return flat.filter(full), np.bincount(text_of.filter(full).to_numpy(), minlength=len(texts))


def _join(left: np.ndarray, right: np.ndarray, factor: int) -> np.ndarray:
    """Hashes of spans followed by spans."""
    mixed = (left ^ (right * np.uint64(0xD6E8FEB86659FD93) + np.uint64(factor))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(32))


def _spans(words: np.ndarray, width: int, factor: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on."""
    if width == 1 or len(words) < width:
        return words[: max(len(words) - width + 1, 0)]
    if width % 2:
        return _join(_spans(words, width - 1, factor)[:-1], words[width - 1 :], factor)
    half = _spans(words, width // 2, factor)
    return _join(half[: -width // 2], half[width // 2 :], factor)


class _Windows(NamedTuple):
    """Windows of some texts: their text, their place in it, the least span in each, and the hashes of all words."""

    text: np.ndarray
    place: np.ndarray
    least: np.ndarray
    at: np.ndarray
    words: np.ndarray


def _windows(texts: pa.Array, width: int) -> _Windows:
    flat, counts = split_words(texts)
    coded = flat.dictionary_encode()
    distinct = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(coded.dictionary))
    words = distinct[coded.indices.to_numpy()] if len(flat) else np.empty(0, np.uint64)
    per_text = np.maximum(counts - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    at = place + (np.cumsum(counts) - counts)[text]
    spans = min(SPANS, width)
    short = _spans(words, width - spans + 1, 0x9FB21C651E98DF25)
    least = np.full(len(at), np.iinfo(np.uint64).max)
    for shift in range(spans if len(at) else 0):
        np.minimum(least, short[at + shift], out=least)
    return _Windows(text, place, least, at, words)


def _count(width: int):
    """Cells that the windows of a task fall in, as ``block, cells``; a cell is listed as often as it is hit."""

    def blocks(pending: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        least = np.concatenate(pending)
        for row, factor in enumerate(ROWS):
            cells = np.sort((least * factor) >> np.uint64(64 - 28))
            block = (cells >> np.uint64(16)).astype(np.int32)
            ends = np.append(np.flatnonzero(np.diff(block)) + 1, len(block)).astype(np.int32)
            offsets = pa.py_buffer(np.append(np.int32(0), ends * 2))
            packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer((cells & np.uint64(CELLS - 1)).astype("<u2"))])
            yield pa.record_batch([pa.array(block[ends - 1] + row * BLOCKS), packed], names=["block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in text_slices(batches):
            found = _windows(batch["text"], width)
            # Neighbours with the same least span count once.
            new = np.append(True, (found.least[1:] != found.least[:-1]) | (found.text[1:] != found.text[:-1]))
            pending.append(found.least[new[: len(found.least)]])
            if sum(map(len, pending)) > PENDING:
                yield from blocks(pending)
                pending = []
        if sum(map(len, pending)):
            yield from blocks(pending)

    return run


def _merge(largest_group: int):
    """Add up each block's cells over all tasks: one bit for each that holds two or more, and a list of the frequent ones."""

    def merged(block: int | None, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if (counts > 1).any():
            bits = np.packbits(counts > 1, bitorder="little").tobytes()
            frequent = np.flatnonzero(counts > largest_group).tolist()
            columns = [pa.array([block], pa.int32()), pa.array([bits]), pa.array([frequent], pa.list_(pa.int32()))]
            yield pa.record_batch(columns, names=["block", "bits", "frequent"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(CELLS, np.int64)
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                if block != current:
                    yield from merged(current, counts)
                    current, counts = block, np.zeros(CELLS, np.int64)
                counts += np.bincount(np.frombuffer(cells.as_buffer(), "<u2"), minlength=CELLS)
        yield from merged(current, counts)

    return run


class Sketch(NamedTuple):
    """Bits of the blocks that have any, where each block's are (block 0 of the bits is empty), and the frequent cells."""

    bits: np.ndarray
    slot: np.ndarray
    frequent: np.ndarray

    def may_repeat(self, least: np.ndarray) -> np.ndarray:
        found = np.ones(len(least), bool)
        for row, factor in enumerate(ROWS):
            cells = (least * factor) >> np.uint64(64 - 28)
            slot = self.slot[(cells >> np.uint64(16)).astype(np.int64) + row * BLOCKS]
            inside = (cells & np.uint64(CELLS - 1)).astype(np.int64)
            found &= (self.bits[slot, inside >> 3] >> (inside & 7).astype(np.uint8)) & 1 > 0
        return found

    def may_be_frequent(self, least: np.ndarray) -> np.ndarray:
        found = np.ones(len(least), bool)
        for row, factor in enumerate(ROWS):
            cells = ((least * factor) >> np.uint64(64 - 28)).astype(np.int64) + row * BLOCKS * CELLS
            found &= np.isin(cells, self.frequent)
        return found


def count_windows(docs: DataFrame, width: int = WIDTH, largest_group: int = LARGEST_GROUP) -> Sketch:
    """The merged sketch of all windows of ``docs(text)``.

    It takes 64 MB at most, however many windows there are. Beyond a few
    hundred million different ones it rules out fewer and fewer, which costs
    time later but loses nothing.
    """
    counted = docs.select("text").mapInArrow(_count(width), "block int, cells binary")
    merged = counted.repartition("block").sortWithinPartitions("block").mapInArrow(_merge(largest_group), "block int, bits binary, frequent array<int>")
    rows = merged.toArrow()
    slot = np.zeros(len(ROWS) * BLOCKS, np.int64)
    slot[rows["block"].to_numpy()] = np.arange(1, rows.num_rows + 1)
    own = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(-1, CELLS // 8)
    frequent = [b * CELLS + c for b, cells in zip(rows["block"].to_pylist(), rows["frequent"].to_pylist()) for c in cells]
    return Sketch(np.concatenate([np.zeros((1, CELLS // 8), np.uint8), own]), slot, np.array(frequent, np.int64))


def _tagged() -> tuple:
    """A document's id, text, and a number that tells texts with the same id apart."""
    return F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), (F.crc32(F.coalesce("text", F.lit(""))) % (1 << 30)).cast("long").alias("tag")


def repeated_windows(docs: DataFrame, width: int = WIDTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id`` and the ``places`` of its windows that also start in a document with a smaller id.

    A place is the number of words before the window, plus 2**32 times a tag
    of the text, for rows that share an id.
    """
    sketch = count_windows(docs, width, largest_group)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    known = docs.where("doc_id is not null").select(*_tagged())

    def windows(frequent: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = _windows(batch["text"], width)
                chosen = np.flatnonzero(shared.value.may_repeat(found.least))
                chosen = chosen[shared.value.may_be_frequent(found.least[chosen]) == frequent]
                at, text = found.at[chosen], found.text[chosen]
                key = _spans(found.words, width, 0xA0761D6478BD642F)[at].view(np.int64)
                check = _spans(found.words, width, 0xE7037ED1A0B428DB)[at].astype(np.uint32).view(np.int32)
                place = found.place[chosen] + (batch["tag"].to_numpy()[text] << 32)
                columns = [pa.array(key), pa.array(check), batch["doc_id"].take(pa.array(text)), pa.array(place)]
                yield pa.record_batch(columns, names=["key", "check", "doc_id", "place"])

        return known.mapInArrow(run, "key long, check int, doc_id long, place long")

    # No such group is larger than largest_group, but for texts that say one word over and over.
    first = F.min("doc_id").over(Window.partitionBy("key", "check"))
    later = windows(False).withColumn("first", first).where("doc_id > first").select("doc_id", "place")
    if not len(sketch.frequent):
        return later.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    # Of frequent windows all places count at first; those in each window's first document are then taken back.
    many = stored(windows(True), "frequent-windows")
    of_document = many.groupBy("key", "check", "doc_id").agg(F.collect_list("place").alias("places"))
    firsts = of_document.groupBy("key", "check").agg(F.min(F.struct("doc_id", "places")).alias("first"))
    back = firsts.select("first.doc_id", F.explode("first.places").alias("back"))
    marks = later.union(many.select("doc_id", "place")).unionByName(back, allowMissingColumns=True)
    places = F.array_except(F.collect_list("place"), F.collect_list("back"))
    return marks.groupBy("doc_id").agg(places.alias("places"))


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs(doc_id, text)``.

    ``text`` has the words that stay, with one space between them. Words are
    compared as they are. Windows are judged on the input, so what one
    document loses does not save a later one. A null text has no words; texts
    of fewer than ``width`` words and rows without an id stay whole, and the
    latter don't count as earlier. Rows that repeat an id don't count as
    earlier than each other. Windows that may occur more than
    ``largest_group`` times are never brought together in one task.
    """
    marks = repeated_windows(docs, width, largest_group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = split_words(batch["text"])
            starts = np.cumsum(counts) - counts
            places = batch["places"]
            row = pc.list_parent_indices(places).to_numpy()
            tag, place = np.divmod(places.flatten().to_numpy(), 1 << 32)
            own = tag == batch["tag"].to_numpy()[row]
            begin = starts[row[own]] + place[own]
            # Windows that begin or end at each word; where more have begun than ended, the word goes.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + width, -1)
            stays = np.cumsum(change)[:-1] == 0
            kept = np.append(0, np.cumsum(stays))[np.append(starts, len(words))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(kept), words.filter(pa.array(stays)))
            removed = counts - np.diff(kept)
            columns = [batch["doc_id"], pa.array(counts), pa.array(removed), pc.binary_join(lists, " ")]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"])

    joined = docs.select(*_tagged()).join(marks, "doc_id", "left").select("doc_id", "text", "tag", "places")
    return joined.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")

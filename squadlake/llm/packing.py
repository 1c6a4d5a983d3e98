"""Packs tokenized documents into fixed-length training sequences.

Packing needs only the number of pieces of each length, a table of at most
``capacity`` rows however large the corpus is. From it the driver plans all
sequences: first the dominance reduction of Martello and Toth permanently
fixes small sets of pieces that no other choice can beat, then best-fit
decreasing packs what remains. Spark ranks the pieces of each length and looks
up the place of each rank, so no task sees more than its share of pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlake.llm.chunks import ChunkStore
from squadlake.llm.tables import gather_ragged, stored, text_slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Run(NamedTuple):
    """Where the pieces of one length with ranks ``first_rank ...`` go.

    Sequences ``first_sequence ...`` take ``per_sequence`` of them each, side
    by side from ``offset`` on.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Plan:
    """Counts of unplaced pieces by length, and the runs placed so far."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.runs: list[Run] = []

    def place(self, length: int, pieces: int, first_sequence: int, per_sequence: int, offset: int) -> None:
        self.runs.append(Run(length, int(self.placed[length]), pieces, first_sequence, per_sequence, offset))
        self.placed[length] += pieces
        self.left[length] -= pieces

    def fix(self, *lengths: int) -> int:
        """Close as many sequences holding exactly ``lengths`` as the counts allow."""
        need = {n: lengths.count(n) for n in lengths}
        times = min(int(self.left[n]) // k for n, k in need.items())
        if times:
            offset = 0
            for n, k in need.items():
                self.place(n, k * times, self.sequences, k, offset)
                offset += n * k
            self.sequences += times
        return times


def _dominating_set(plan: _Plan, length: int) -> tuple[int, ...] | None:
    """Pieces that, joined with one of ``length``, are at least as good as any other choice."""
    room = plan.capacity - length
    plan.left[length] -= 1
    lengths = np.flatnonzero(plan.left)
    smallest = np.repeat(lengths[:3], np.minimum(plan.left[lengths[:3]], 3))[:3]
    fitting = lengths[lengths <= room]
    try:
        if not len(fitting):
            return ()
        largest = int(fitting[-1])
        if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return (largest,)
        if len(smallest) < 3 or smallest.sum() > room:
            # At most two others fit: one that is as long as the best two beats them.
            partner = np.searchsorted(fitting, room - fitting, side="right") - 1
            if largest >= (fitting + fitting[partner])[partner >= 0].max(initial=0):
                return (largest,)
        return None
    finally:
        plan.left[length] += 1


def _reduce(plan: _Plan) -> None:
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(plan.left)[::-1].tolist():
            while plan.left[length] and (others := _dominating_set(plan, length)) is not None:
                if not plan.fix(length, *others):
                    break
                changed = True


def _best_fit(plan: _Plan) -> None:
    """Best-fit decreasing over ranges of equally filled sequences."""
    open_ranges: list[list[tuple[int, int]]] = [[] for _ in range(plan.capacity + 1)]
    has_range = np.zeros(plan.capacity + 1, bool)

    def fill(length: int, room: int, first: int, n: int) -> None:
        each = room // length
        pieces = min(int(plan.left[length]), each * n)
        full, rest = divmod(pieces, each)
        offset = plan.capacity - room
        if full:
            plan.place(length, full * each, first, each, offset)
            keep(room - each * length, first, full)
        if rest:
            plan.place(length, rest, first + full, rest, offset)
            keep(room - rest * length, first + full, 1)
        keep(room, first + full + (rest > 0), n - full - (rest > 0))

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            open_ranges[room].append((first, n))
            has_range[room] = True

    for length in np.flatnonzero(plan.left)[::-1].tolist():
        while plan.left[length]:
            fits = np.flatnonzero(has_range[length:])
            if len(fits):
                room = length + int(fits[0])
                first, n = open_ranges[room].pop()
                has_range[room] = bool(open_ranges[room])
            else:
                room, first = plan.capacity, plan.sequences
                n = -(-int(plan.left[length]) // (plan.capacity // length))
                plan.sequences += n
            fill(length, room, first, n)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of every length from 1 to ``capacity``."""
    plan = _Plan(counts, capacity)
    _reduce(plan)
    _best_fit(plan)
    return plan.runs


def pack(items: DataFrame, capacity: int, order_by: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items that have a ``length`` of 1 to ``capacity``.

    Every row is placed, repeated rows too, and each sequence is filled
    without gaps from offset 0. Columns of the input named ``sequence_id`` or
    ``offset`` are replaced. An empty input gives an empty result. Items of
    one length are numbered in as many slices as a shuffle has partitions, so
    a length that a third of all items share is numbered by many tasks.
    """
    spark = items.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = stored(
        items.drop("sequence_id", "offset", "_slice").withColumn("_slice", F.pmod(F.xxhash64(*order_by), F.lit(slices))),
        "pack-items",
    )
    counted = items.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(
        plan_sequences(counts, capacity) or [Run(0, 0, 0, 0, 1, 0)],
        "_length long, _first long, _pieces long, _sequence long, _each long, _offset long",
    )
    within = Window.partitionBy("length", "_slice").orderBy(*order_by)
    ranked = (
        items.withColumn("_rank", F.row_number().over(within))
        .join(starts, ["length", "_slice"])
        .withColumn("_rank", F.col("_rank") - 1 + F.col("_before"))
    )
    # The plan's size depends on the capacity alone, so it may be broadcast.
    placed = ranked.join(
        F.broadcast(runs),
        (F.col("length") == F.col("_length"))
        & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_pieces")),
    )
    nth = F.col("_rank") - F.col("_first")
    return placed.select(
        *[c for c in items.columns if c != "_slice"],
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).cast("long").alias("offset"),
    )


@lru_cache(maxsize=2)
def _word_store(tokenizer_file: str) -> ChunkStore:
    """Ids of words under a tokenizer that drops white space."""
    # Spark already runs a task on every core; more threads would only get in each other's way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}
    mark, mark_id = next(iter(special.items()))

    def ids_of(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids_of("to be\nor") != ids_of("to") + ids_of("be") + ids_of("or"):
        raise ValueError(f"{tokenizer_file} does not encode each word by itself")

    suffix = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"]
    is_end = np.zeros(tokenizer.get_vocab_size(), bool)
    is_end[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def ids_of_lines(words: list[str], between: str) -> np.ndarray:
        texts = [between.join([*words[i : i + 2000], ""]) for i in range(0, len(words), 2000)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.concatenate([np.empty(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])

    def encode_letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words of letters alone have one word end each, so a space between them is enough.
        flat = ids_of_lines(words, " ")
        ends = np.flatnonzero(is_end[flat]) + 1
        return (flat, np.diff(ends, prepend=0)) if len(ends) == len(words) else encode_marked(words)

    def encode_marked(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A special token after each word shows where its ids end.
        flat = ids_of_lines(words, mark)
        marks = flat == mark_id
        return flat[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def encode_alone(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(ids_of(w), np.uint32) for w in words]
        return np.concatenate([np.empty(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        array = pa.array(words, pa.string())
        special_inside = reduce(pc.or_, [pc.match_substring(array, s) for s in special]).to_numpy(zero_copy_only=False)
        letters = np.fromiter((w.lower().isalpha() for w in words), bool, len(words))
        kinds = [(letters, encode_letters), (special_inside, encode_alone), (~letters & ~special_inside, encode_marked)]
        starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        parts, before = [], 0
        for chosen, encode in kinds:
            ids, lengths[chosen] = encode(array.filter(pa.array(chosen)).to_pylist())
            starts[chosen] = before + np.cumsum(lengths[chosen]) - lengths[chosen]
            parts.append(ids)
            before += len(ids)
        return gather_ragged(np.concatenate(parts), starts, lengths), lengths

    words = ChunkStore(encode_words)

    def encode_new(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A comma or full stop after letters is a word of its own.
        return words.encode([(c[:-1], c[-1]) if c[-1:] in (",", ".") and c[:-1].lower().isalpha() else (c,) for c in chunks])

    return ChunkStore(encode_new)


def token_pieces(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut what exceeds ``capacity`` tokens.

    A document's ids are those of its text plus ``end_id``; a null or empty
    text is ``end_id`` alone. One row per piece: ``piece`` counts from 0,
    ``start`` is the number of the document's ids before it, ``ids`` holds its
    ids as little-endian unsigned 32-bit integers and ``ids_crc32`` their
    checksum. Without ``with_ids`` only the checksum is returned. The
    tokenizer must drop white space; it defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _word_store(path)
        for batch in text_slices(batches, max_bytes=12_000_000):
            words = pc.split_pattern(pc.replace_substring(pc.fill_null(batch["text"], ""), "\n", " "), " ")
            ids, counts = store.encode_flat(words.flatten(), pc.list_value_length(words).to_numpy())
            ends = np.cumsum(counts)
            rows: list[tuple] = []
            for doc_id, begin, end in zip(batch["doc_id"].to_pylist(), (ends - counts).tolist(), ends.tolist()):
                own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), crc32(part), *([part.tobytes()] if with_ids else [])))
            columns = zip(*rows)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(rows[0])]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    One row per piece as in :func:`token_pieces`, with ``sequence_id`` and the
    ``offset`` of the piece in its sequence.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity), capacity, ["doc_id", "piece"])

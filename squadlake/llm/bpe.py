"""Byte-level BPE encoding and decoding.

Encoding keeps, for every word, a segment tree over the merge ranks of its
adjacent symbol pairs. The root names the leftmost pair of lowest rank; after
that merge only the pairs beside it change, so three leaves and their parents
are updated, and the word is done when the root holds no mergeable pair. Words
of like length are merged side by side as rows of one array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.chunks import ChunkStore
from squadlake.llm.tables import gather_ragged, text_slices, texts_of

#: How byte-level BPE splits a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between white space, or at the end after some: there a text can't be cut before its spaces.
UNCUT = regex.compile(r"\s (?:\s|\Z)")
NO_PAIR = np.int64(2**62)
#: Longer words are merged one by one with plain lists.
SIDE_BY_SIDE = 64


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves, all others for the code
    points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCodec:
    """Vocabulary and merge ranks of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        self.first_ids = np.array([vocab[c] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        byte_of = {c: b for b, c in enumerate(letters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.fromiter(map(len, table), np.int64, len(table))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = ChunkStore(self._encode_words)
        self.chunks = ChunkStore(self._encode_chunks)

    # Merging

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """Rank and place of each pair as one number; NO_PAIR if it doesn't merge."""
        pair = (left << 32) | right
        slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = (self.pairs[slot] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[slot] * leaves + at, NO_PAIR)

    def _merge_rows(self, symbols: np.ndarray) -> None:
        """Merge every row of ``symbols`` in place; -1 marks no symbol.

        Rows have a power of two of places and one more, always -1, that
        stands for the neighbour of the first and the last symbol.
        """
        rows, leaves = len(symbols), symbols.shape[1] - 1
        places = np.arange(leaves)
        tree = np.full((rows, 2 * leaves), NO_PAIR)
        tree[:, leaves:] = self._keys(symbols[:, :-1], symbols[:, 1:], places, leaves)
        for n in 2 ** np.arange(leaves.bit_length() - 2, -1, -1):
            tree[:, n : 2 * n] = np.minimum(tree[:, 2 * n : 4 * n : 2], tree[:, 2 * n + 1 : 4 * n : 2])
        after = np.tile(np.append(places + 1, leaves), (rows, 1))
        before = np.tile(np.append(places - 1, leaves), (rows, 1))
        before[:, 0] = leaves

        def update(row: np.ndarray, place: np.ndarray, key: np.ndarray) -> None:
            node = place + leaves
            tree[row, node] = key
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            rank, left = np.divmod(tree[row, 1], leaves)
            right = after[row, left]
            following, previous = after[row, right], before[row, left]
            symbols[row, left] = self.merged[rank]
            symbols[row, right] = -1
            after[row, left] = following
            before[row, following] = left
            update(row, right, np.full(len(row), NO_PAIR))
            update(row, left, self._keys(symbols[row, left], symbols[row, following], left, leaves))
            has = np.flatnonzero(previous < leaves)
            if len(has):
                r, p = row[has], previous[has]
                update(r, p, self._keys(symbols[r, p], symbols[r, left[has]], p, leaves))
            row = row[tree[row, 1] < NO_PAIR]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length."""
        leaves = 1 << (len(symbols) - 1).bit_length()
        none = (len(self.merged), 0)
        tree = [none] * (2 * leaves)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def key(left: int, right: int) -> tuple[int, int]:
            if left < 0 or right >= len(symbols):
                return none
            rank = self.rank_of.get((symbols[left] << 32) | symbols[right])
            return none if rank is None else (rank, left)

        for i in range(len(symbols)):
            tree[leaves + i] = key(i, i + 1)
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            rank, left = tree[1]
            right = after[left]
            symbols[left], symbols[right] = int(self.merged[rank]), -1
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
            changed = [(right, none), (left, key(left, following))]
            if before[left] >= 0:
                changed.append((before[left], key(before[left], left)))
            for place, value in changed:
                node = leaves + place
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [s for s in symbols if s >= 0]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = self.first_ids[np.frombuffer(b"".join(raw), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        counts = np.zeros(len(raw), np.int64)
        merged: list[np.ndarray] = []
        order: list[np.ndarray] = []
        low = 0
        for leaves in 2 ** np.arange(SIDE_BY_SIDE.bit_length()):
            chosen = np.flatnonzero((sizes > low) & (sizes <= leaves))
            low = leaves
            for part in np.array_split(chosen, len(chosen) // 20_000 + 1):
                if not len(part):
                    continue
                symbols = np.full((len(part), leaves + 1), -1, np.int64)
                inside = np.arange(leaves + 1) < sizes[part, None]
                symbols[inside] = gather_ragged(flat, starts[part], sizes[part])
                if leaves > 1:
                    self._merge_rows(symbols)
                kept = symbols >= 0
                counts[part] = kept.sum(1)
                merged.append(symbols[kept])
                order.append(part)
        for i in np.flatnonzero(sizes > SIDE_BY_SIDE):
            ids = self._merge_long(flat[starts[i] : starts[i] + sizes[i]].tolist())
            counts[i] = len(ids)
            merged.append(np.array(ids, np.int64))
            order.append(np.array([i]))
        if not merged:
            return np.empty(0, np.int64), counts
        placed = np.concatenate(order)
        begins = np.zeros(len(raw), np.int64)
        begins[placed] = np.cumsum(counts[placed]) - counts[placed]
        return gather_ragged(np.concatenate(merged), begins, counts), counts

    # Texts

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not any(s in c for s in self.special for c in chunks):
            return self.words.encode([WORD.findall(c) for c in chunks])
        found = []
        for chunk in chunks:
            plain = self.specials.split(chunk)
            marks = [self.special[m] for m in self.specials.findall(chunk)]
            ids, counts = self.words.encode([WORD.findall(p) for p in plain])
            parts = np.split(ids, np.cumsum(counts)[:-1])
            found.append(np.concatenate([parts[0], *(x for m, p in zip(marks, parts[1:]) for x in ([m], p))]))
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text."""
        chunked = []
        for text in texts:
            if UNCUT.search(text):
                chunked.append([text])
            else:
                first, *rest = text.split(" ")
                chunked.append([first, *[" " + c for c in rest]])
        return self.chunks.encode(chunked)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        raw = gather_ragged(self.bytes, self.starts[ids], self.lengths[ids])
        return raw.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_file: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_file)


def _path(tokenizer_file: str | None) -> str:
    return tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token ids of every text of ``docs(doc_id, text)``: ``doc_id, ids``.

    A null text counts as empty and has no ids; every input row gives one
    output row. Strings of special tokens in a text become those tokens. The
    tokenizer file defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = _path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, counts = codec(path).encode(texts_of(batch))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch["doc_id"], lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add the ``text`` that the ``ids`` of ``encoded(doc_id, ids)`` spell; null ids spell an empty text."""
    path = _path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            texts = []
            for i in range(batch.num_rows):
                ids = lists[i].values
                texts.append("" if ids is None else codec(path).decode(ids.to_numpy(zero_copy_only=False)))
            yield pa.record_batch([batch["doc_id"], lists, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        run, "doc_id long, ids array<int>, text string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)``, decode its ids again, and give digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row:
    digests of the ids as decimal numbers joined by commas, and of the decoded
    text. Long outputs never leave the task, which holds one text's at a time.
    """
    path = _path(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for batch in text_slices(batches):
            ids, counts = own.encode(texts_of(batch))
            digests, decoded = [], []
            for part in np.split(ids, np.cumsum(counts)[:-1]):
                digests.append(sha256(",".join(map(str, part.tolist())).encode()).hexdigest())
                decoded.append(sha256(own.decode(part).encode()).hexdigest())
            columns = [batch["doc_id"], pa.array(counts), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

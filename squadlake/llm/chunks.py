"""Token ids of repeated text chunks, encoded once per worker and then looked up.

Most words of a corpus repeat, so a worker keeps the ids of the chunks it has
met in one flat array and encodes only new ones. The most frequent chunks come
early, so once the store has reached its size in bytes it stays as it is, and
other chunks are encoded anew. Results do not depend on what it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from squadlake.llm.tables import gather_ragged

#: Encodes new chunks: the ids of all of them end to end, and how many each has.
EncodeNew = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


#: What a chunk takes besides its own letters: a text object, its entry in the index, and its place.
OVERHEAD = 150


class ChunkStore:
    def __init__(self, encode_new: EncodeNew, max_bytes: int = 60_000_000):
        self._encode_new = encode_new
        self._room = max_bytes
        self._slot: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._lengths = np.empty(0, np.int64)

    def _add(self, new: list[str]) -> None:
        ids, lengths = self._encode_new(new)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._slot.update(zip(new, range(len(self._slot), len(self._slot) + len(new))))
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _drop(self, last: list[str]) -> None:
        """Forget the chunks added last."""
        for chunk in last:
            del self._slot[chunk]
        kept = len(self._slot)
        self._ids = self._ids[: self._starts[kept]].copy()
        self._starts, self._lengths = self._starts[:kept].copy(), self._lengths[:kept].copy()

    def encode(self, chunked: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each text.

        ``chunked`` has each text as the list of its chunks in order.
        """
        flat = pa.array(list(chain.from_iterable(chunked)), pa.string())
        return self.encode_flat(flat, np.fromiter(map(len, chunked), np.int64, len(chunked)))

    def encode_flat(self, chunks: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, for the chunks of all texts end to end and their number in each text."""
        flat = chunks.dictionary_encode()
        distinct = flat.dictionary.to_pylist()
        new = [c for c in distinct if c not in self._slot]
        if new:
            self._add(new)
        slots = np.fromiter(map(self._slot.__getitem__, distinct), np.int64, len(distinct))
        slots = slots[flat.indices.to_numpy()] if len(distinct) else slots
        lengths = self._lengths[slots]
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        totals = np.concatenate([[0], np.cumsum(lengths)])
        found = gather_ragged(self._ids, self._starts[slots], lengths), np.diff(totals[ends])
        if new:
            size = sum(map(len, new)) + len(new) * OVERHEAD
            if size > self._room:
                self._drop(new)
            else:
                self._room -= size
        return found

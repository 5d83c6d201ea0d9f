"""Cut the texts of an Arrow batch into words without a Python loop over words.

The words of a batch are slices of the batch's own UTF-8 buffer, so cutting costs a few
vectorised passes over the bytes, and Arrow's dictionary encoding finds the distinct
words.  Whatever is expensive per word (tokenising, hashing) is then done once per
distinct word and looked up for every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts handled at a time inside one task, so memory does not depend on the batch size.
SLICE_BYTES = 8 << 20
# Words a worker process remembers: about 200 bytes each.
CACHED_WORDS = 1_000_000


def byte_set(characters: bytes) -> np.ndarray:
    """A table of 256 flags, true for the given bytes."""
    flags = np.zeros(256, dtype=bool)
    flags[np.frombuffer(characters, dtype=np.uint8)] = True
    return flags


def sliced(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` holds about ``limit`` bytes (a longer text alone)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = utf8_parts(column)[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: the bytes of all texts in a row, and where each begins; null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Units:
    """The texts of a batch as runs of separators, each with the word that follows it.

    ``distinct`` holds every different unit once, ``codes`` names the unit of each
    occurrence in order, and ``bounds`` says where each text's occurrences begin.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
        is_space = separators[data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = is_space[1:] & ~is_space[:-1]
        begins[offsets[:-1]] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        edges = np.append(starts, len(data)).astype(np.int64)
        slices = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        )
        encoded = slices.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(starts, offsets)

    def words(self) -> list[bytes]:
        """The distinct units as Python objects (made by way of numpy, which is several times faster)."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """What a worker process already knows about words, up to a fixed number of them.

    Words live in two generations.  When the younger is full it becomes the older one,
    so words that keep coming back stay known and the rest are forgotten.
    """

    def __init__(self, limit: int = CACHED_WORDS):
        self.limit, self.young, self.old = limit // 2, {}, {}

    def values(self, words: list[bytes], compute: Callable[[list[bytes]], Iterable]) -> list:
        """The value, never None, of each of the different ``words``; ``compute`` gives those not known yet."""
        young, old = self.young, self.old
        if len(young) > self.limit:
            young, old = self.young, self.old = {}, young
        known = list(map(young.get, words))
        unseen = [w for w, value in zip(words, known, strict=True) if value is None]
        if not unseen:
            return known
        missing = [w for w in unseen if w not in old]
        young.update((w, old[w]) for w in unseen if w in old)
        young.update(zip(missing, compute(missing), strict=True))
        return list(map(young.__getitem__, words))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)

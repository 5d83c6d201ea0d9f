"""Find passages of benchmark items in training documents, and remove them.

Every run of ten words of an item is a window (a shorter item is one window as a whole).
The windows go to every executor as a sorted set of hashes.  The windows of each document
are looked up there as it is read, so no text is shuffled, and every hit is verified word
by word against the item.

Words are numbered by the vocabulary of the benchmark.  A word that no item holds has no
number, and no window across it can be a hit.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import Units, byte_set, ragged, utf8_parts
from rankloom.session import cut_lineage

WINDOW_WORDS = 10
# Benchmark text whose windows are sent to the executors at a time.
PASS_BYTES = 64 << 20

WORD = rb"[0-9A-Za-z\x80-\xff]+"
# Letters in lower case, digits and all bytes of non-ASCII characters; the rest is a space.
FOLDED = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)] + [*range(128, 256)], np.uint8)
SPACE = byte_set(b" ")


def word_stream(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(distinct, codes, bounds)``: the texts' words in a row, and where each text's begin."""
    data, offsets = utf8_parts(texts)
    units = Units(FOLDED[data], offsets, SPACE)
    distinct = pc.ascii_ltrim(units.distinct.cast(pa.large_string()), " ")
    is_word = pc.greater(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)[units.codes]
    return distinct, units.codes[is_word], np.concatenate([[0], np.cumsum(is_word)])[units.bounds]


class WindowSet:
    """The windows of benchmark items with ``names`` and ``texts``."""

    def __init__(self, names: list[str], texts: pa.Array, window: int):
        distinct, codes, bounds = word_stream(texts)
        self.vocabulary = distinct.unique()
        self.words = pc.index_in(distinct, self.vocabulary).to_numpy()[codes].astype(np.int64)
        self.names = np.array(sorted(set(names)), object)
        item = np.searchsorted(self.names, np.array(names, object)) if names else np.zeros(0, np.int64)
        sizes = np.diff(bounds)
        lengths = np.minimum(sizes, window)
        self.tables = {}  # by length: sorted hashes, where each window stands, and its items
        for length in np.unique(lengths[lengths > 0]).tolist():
            whole = np.flatnonzero(lengths == length)
            windows = sizes[whole] - length + 1
            at = ragged(bounds[whole], windows)
            owner = np.repeat(item[whole], windows)
            content = self.words[at[:, None] + np.arange(length)]
            for seed in count():  # until different windows have different hashes
                powers = np.random.default_rng(seed).integers(1, 1 << 63, length, np.uint64) * np.uint64(2) + np.uint64(1)
                hashes, first, which = np.unique(self.hashes(self.words, powers)[at], return_index=True, return_inverse=True)
                if (content == content[first][which]).all():
                    break
            pairs = np.unique(which.astype(np.int64) * len(self.names) + owner)
            starts = np.searchsorted(pairs, np.arange(len(hashes) + 1) * len(self.names))
            self.tables[length] = powers, hashes, at[first], starts, pairs % max(1, len(self.names))

    @staticmethod
    def hashes(words: np.ndarray, powers: np.ndarray) -> np.ndarray:
        """A hash of the ``len(powers)`` words from each place on."""
        numbers = (words + 1).astype(np.uint64)
        found = np.zeros(max(0, len(words) - len(powers) + 1), np.uint64)
        for i, power in enumerate(powers):
            found += numbers[i : i + len(found)] * power
        return found ^ (found >> np.uint64(32))

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """``[n_words, hit_words, item_ids]`` of each text."""
        distinct, codes, bounds = word_stream(texts)
        words = pc.fill_null(pc.index_in(distinct, self.vocabulary), -1).to_numpy()[codes].astype(np.int64)
        edges = np.zeros(len(words) + 1, np.int64)  # +1 where a hit begins, -1 after its end
        met = []
        for length, (powers, hashes, places, starts, items) in self.tables.items():
            sought = self.hashes(words, powers)
            row = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 1)
            at = np.flatnonzero(hashes[row] == sought)
            row = row[at]
            text = np.searchsorted(bounds, at, side="right") - 1
            same = at + length <= bounds[text + 1]
            for i in range(length):
                same &= words[np.minimum(at + i, len(words) - 1)] == self.words[places[row] + i]
            at, row, text = at[same], row[same], text[same]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            pairs = np.unique(text * len(hashes) + row)
            text, row = pairs // len(hashes), pairs % len(hashes)
            many = starts[row + 1] - starts[row]
            met.append(np.repeat(text, many) * len(self.names) + items[ragged(starts[row], many)])
        hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
        pairs = np.unique(np.concatenate([*met, np.zeros(0, np.int64)]))
        of_text = np.arange(len(bounds)) * len(self.names)
        positions = hit - bounds[np.searchsorted(bounds, hit, side="right") - 1]
        names = pa.array(self.names[pairs % max(1, len(self.names))], pa.string())
        return [
            pa.array(np.diff(bounds), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(hit, bounds), pa.int32()), pa.array(positions, pa.int32())),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs, of_text), pa.int32()), names),
        ]


def benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_words`` and ``item_ids``.

    ``hit_words`` are the places, from 0, of all words inside a window of some item, and
    ``item_ids`` the items with such a window, sorted as strings.  A-Z count as a-z; words
    are runs of ASCII letters, digits and non-ASCII characters.  Null texts have no words,
    and items without a word match nothing.  Items that share an id are one item, and a null
    id is an empty one.  Repeated rows and other columns stay; no column may have the name
    of a new one.  Empty tables are fine on either side.

    The benchmark is read in parts of about ``pass_bytes``, so what is broadcast has a fixed
    size.  A benchmark larger than that costs one pass over the documents per part.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    found = documents
    places, names = [], []
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toArrow()
        windows = WindowSet(part["item"].to_pylist(), pa.chunked_array(part["text"], pa.string()).combine_chunks(), window)
        shared = documents.sparkSession.sparkContext.broadcast(windows)
        places.append(f"_places{i}")
        names.append(f"_items{i}")
        fields = StructType().add(f"_words{i}", "long").add(places[i], ArrayType(IntegerType())).add(names[i], ArrayType(StringType()))
        found = with_text_columns(found, text, lambda t, shared=shared: shared.value.scan(t), fields)
        if passes > 1:
            found = cut_lineage(found, "overlaps")
    return found.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.col("_words0").alias("n_words"),
        _merged(places).alias("hit_words"),
        _merged(names).alias("item_ids"),
    )


def _merged(lists: list[str]) -> F.Column:
    """All different values of some sorted array columns, sorted."""
    return F.col(lists[0]) if len(lists) == 1 else F.array_sort(reduce(F.array_union, map(F.col, lists)))


def without_overlaps(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of :func:`benchmark_overlaps` with all hit words cut out of ``text``, and its own columns dropped.

    What stands between words stays.  To remove whole documents instead, keep the rows
    where ``hit_words`` is empty.
    """

    def cut(texts: pa.Array, hits: pa.Array) -> list[pa.Array]:
        kept = texts.to_pylist()
        for i in np.flatnonzero(pc.greater(pc.list_value_length(hits), 0).to_numpy(zero_copy_only=False)).tolist():
            data = kept[i].encode()
            spans = [m.span() for m in re.finditer(WORD, data)]
            edges = [0, *[e for n in hits[i].as_py() for e in spans[n]], len(data)]
            kept[i] = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        return [pa.array(kept, pa.string())]

    cleaned = with_text_columns(found, text, cut, StructType().add("_cleaned", "string"), keep_text=False, others=("hit_words",))
    own = {"n_words", "hit_words", "item_ids"}
    return cleaned.select(*[F.col("_cleaned").alias(text) if c == text else F.col(f"`{c}`") for c in found.columns if c not in own])

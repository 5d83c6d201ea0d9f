"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two of its lines.  Its parts are written with a mark before each,
and the middle comes last: ``<P>prefix<S>suffix<M>middle``, or with the suffix first.
Which documents are rearranged, and where they are cut, follows from their keys alone.

The texts of a batch lie in a row as UTF-8.  That row is divided into fixed blocks, and
Fenwick trees hold how many lines end, and how many characters begin, in each of them.  A
descent by binary lifting finds the block in which the n-th line ends, so only that block
is searched for the place itself.  No text is split into lines, however long it is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import utf8_parts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 4096
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"


class BlockCounts:
    """Counts marked bytes before a place, and finds the n-th of them."""

    def __init__(self, marked: np.ndarray):
        self.marked = marked
        counts = [np.count_nonzero(marked[i : i + BLOCK_BYTES]) for i in range(0, len(marked), BLOCK_BYTES)]
        running = np.cumsum([0, *counts])
        node = np.arange(len(running))
        self.tree = running - running[node - (node & -node)]

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes lie before each place."""
        node = places // BLOCK_BYTES
        starts = (node * BLOCK_BYTES).tolist()
        found = np.array([np.count_nonzero(self.marked[a:b]) for a, b in zip(starts, places.tolist(), strict=True)], np.int64)
        while node.any():
            found += self.tree[node]
            node = node & (node - 1)
        return found

    def after(self, ranks: np.ndarray) -> np.ndarray:
        """The place after the marked byte of each rank, from 1; there must be as many."""
        blocks = len(self.tree) - 1
        node, left = np.zeros(len(ranks), np.int64), ranks.copy()
        step = 1 << blocks.bit_length()
        while step := step >> 1:
            further = np.minimum(node + step, blocks)
            skips = (node + step <= blocks) & (self.tree[further] < left)
            left -= np.where(skips, self.tree[further], 0)
            node = np.where(skips, further, node)
        starts = (node * BLOCK_BYTES).tolist()
        inside = [np.flatnonzero(self.marked[a : a + BLOCK_BYTES])[n - 1] for a, n in zip(starts, left.tolist(), strict=True)]
        return node * BLOCK_BYTES + np.array(inside, np.int64) + 1


def draws(keys: pa.Array, seed: int) -> np.ndarray:
    """Four even 32-bit numbers for each key: the start of the SHA-256 digest of ``seed:key``."""
    named = ["" if k is None else k for k in keys.to_pylist()]
    digests = b"".join(hashlib.sha256(f"{seed}:{k}".encode()).digest()[:16] for k in named)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def rearranged(texts: pa.Array, drawn: np.ndarray, percent: int, suffix_first: int) -> list[pa.Array]:
    """``[n_units, form, prefix_chars, middle_chars, output]`` of each text."""
    data, offsets = utf8_parts(texts)
    begins, ends = offsets[:-1], offsets[1:]
    lines, characters = BlockCounts(data == 10), BlockCounts((data & 0xC0) != 0x80)
    above = lines.before(offsets)
    open_end = (ends > begins) & (data[np.maximum(ends, 1) - 1] != 10) if len(data) else np.zeros(len(begins), bool)
    n_units = np.diff(above) + open_end
    cuts = np.sort(drawn[:, :2] % (n_units[:, None] + 1), axis=1)
    places = np.where(cuts == 0, begins[:, None], ends[:, None])
    inner = (cuts > 0) & (cuts < n_units[:, None])
    places[inner] = lines.after((above[:-1, None] + cuts)[inner])
    sizes = np.diff(characters.before(np.column_stack([begins, places]).ravel()).reshape(-1, 3), axis=1)
    forms, outputs = [], []
    whole = data.tobytes()
    chosen = drawn[:, 2] % 100 < percent
    first = drawn[:, 3] % 100 < suffix_first
    rows = zip(begins.tolist(), *places.T.tolist(), ends.tolist(), chosen.tolist(), first.tolist(), strict=True)
    for start, one, two, end, is_chosen, is_first in rows:
        text = whole[start:end]
        if not is_chosen or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
            forms.append(PLAIN)
            outputs.append(text)
            continue
        prefix, suffix = PREFIX + whole[start:one], SUFFIX + whole[two:end]
        forms.append(SUFFIX_FIRST if is_first else PREFIX_FIRST)
        outputs.append((suffix + prefix if is_first else prefix + suffix) + MIDDLE + whole[one:two])
    plain = np.array([f == PLAIN for f in forms], bool)
    return [
        pa.array(n_units, pa.int64()),
        pa.array(forms, pa.string()),
        pa.array(sizes[:, 0], pa.int64(), mask=plain),
        pa.array(sizes[:, 1], pa.int64(), mask=plain),
        pa.array(outputs, pa.binary()).cast(pa.string()),
    ]


def fill_in_middle(
    documents: DataFrame, seed: int, percent: int = 100, suffix_first: int = 50, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``documents`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the documents are rearranged, and of these ``suffix_first`` per
    cent begin with the suffix (``form`` is then ``spm``, else ``psm``).  Both cuts fall
    before, between or after the ``n_units`` lines, so any part may be empty.  ``plain``
    documents keep their text as ``output`` and have no part sizes: those not chosen, empty
    or null texts, and texts that hold one of the marks.  Rows that repeat a key are drawn
    alike; a null key counts as an empty one.  Other columns stay; none of them may have
    the name of a new one.  An empty table gives an empty result.
    """

    def arrange(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        return rearranged(texts, draws(keys, seed), percent, suffix_first)

    fields = StructType().add("n_units", "long").add("form", "string").add("prefix_chars", "long")
    fields = fields.add("middle_chars", "long").add("output", "string")
    return with_text_columns(documents, text, arrange, fields, others=(key,))


def original_text(output: str = "output", form: str = "form") -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    part = F.split(F.col(output), "<[PSM]>")
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(output))
    )

"""Find licenses in whole texts: their full texts, also slightly changed, and wordings that name them.

A text is read in overlapping windows of words.  Each window's MinHash values, one per
band, are looked up among those of the licenses' full texts; the number of bands follows
from the window's size, so that a license in it is retrieved with a probability of at least
99.9 %.  A retrieved license is then checked exactly: at least 75 % of its five-word
shingles must occur in the window.

Licenses share passages, and many name others.  Where findings overlap, the one with the
most words in common with the text counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.llm.license_names import PLAIN, named_licenses
from rankloom.llm.text_units import Units, byte_set, sliced, utf8_parts

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75
MOST_MISSED = 0.001
SPACE = byte_set(b" ")
# Words are runs of letters and digits: upper case becomes lower case, other ASCII a space.
LOWERED = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def full_texts() -> dict[str, str]:
    """The full texts of common licenses by their SPDX names."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("rankloom.llm").joinpath("license_texts").iterdir()}
    # The AGPL is the GPL under another name, but for one section and parts of the preamble.
    names = ("General Public License", "GENERAL PUBLIC LICENSE")
    other = texts["GPL-3.0"]
    for name, affero in zip(names, ("Affero ", "AFFERO "), strict=True):
        other = other.replace(f"GNU {name}", f"GNU {affero}{name}")
    return texts | {"AGPL-3.0": other}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


POWERS = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: the hash of every run of five words, and where each text's begin."""
    data, offsets = utf8_parts(texts)
    units = Units(LOWERED[data], offsets, SPACE)
    words = [w.strip() for w in units.distinct.to_pylist()]
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    real = np.fromiter(map(len, words), np.int64, len(words))[units.codes] > 0
    stream = hashed[units.codes[real]]
    bounds = np.concatenate([[0], np.cumsum(real)])[units.bounds]
    runs = np.zeros(max(0, len(stream) - SHINGLE_WORDS + 1), np.uint64)
    for i, power in enumerate(POWERS):
        runs += stream[i : i + len(runs)] * power
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = text[: len(runs)] == text[SHINGLE_WORDS - 1 :]  # a run must not reach into the next text
    return mixed(runs[whole]), np.searchsorted(text[: len(runs)][whole], np.arange(len(texts) + 1))


@dataclass
class WindowSize:
    """Templates of similar length, and the bands that retrieve them from windows of two steps."""

    step: int
    names: list[str]
    shingles: list[np.ndarray]
    factors: np.ndarray
    least: np.ndarray  # template, band -> MinHash value


def window_sizes(templates: dict[str, str]) -> list[WindowSize]:
    """Group ``templates`` by length; a template needs at least five words."""
    groups: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, notice in sorted(templates.items()):
        shingles = np.unique(shingle_stream(pa.array([notice]))[0])
        if not len(shingles):
            raise ValueError(f"the template {name} has fewer than {SHINGLE_WORDS} words")
        groups.setdefault(max(4, 1 << math.ceil(math.log2(len(shingles)))), []).append((name, shingles))
    sizes = []
    for step, members in sorted(groups.items()):
        fewest = min(math.ceil(LEAST_CONTAINED * len(s)) for _, s in members)
        # The least similar pair of a window and a template that it contains.
        similarity = min(fewest, 2 * step) / (2 * step + max(len(s) for _, s in members) - fewest)
        bands = math.ceil(math.log(MOST_MISSED) / math.log(1 - similarity))
        factors = mixed(np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        least = np.array([(s[:, None] * factors).min(axis=0) for _, s in members])
        sizes.append(WindowSize(step, [n for n, _ in members], [s for _, s in members], factors, least))
    return sizes


@dataclass
class Notice:
    """A license found in a text, between two of its words; ``common`` counts what they share."""

    text: int
    license: str
    common: int
    share: float
    first: int
    last: int


def notices_in(texts: pa.Array, sizes: list[WindowSize]) -> Iterator[Notice]:
    """Every window's templates."""
    shingles, bounds = shingle_stream(texts)
    for size in sizes:
        # Steps begin anew with each text; a window is a step and the one after it.
        lengths = np.diff(bounds)
        steps = -(-lengths // size.step)
        text = np.repeat(np.arange(len(texts)), steps)
        first = np.repeat(np.cumsum(steps) - steps, steps)
        starts = bounds[text] + (np.arange(len(text)) - first) * size.step
        if not len(starts):
            continue
        retrieved = np.zeros((len(size.names), len(starts)), bool)
        paired = np.append(text[1:] == text[:-1], False)
        for band, factor in enumerate(size.factors):
            least = np.minimum.reduceat(shingles * factor, starts)
            least[:-1] = np.where(paired[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
            for template in range(len(size.names)):
                retrieved[template] |= least == size.least[template, band]
        for template, window in zip(*np.nonzero(retrieved), strict=True):
            start, end = starts[window], min(bounds[text[window] + 1], starts[window] + 2 * size.step)
            inside = np.isin(shingles[start:end], size.shingles[template])
            common = len(np.unique(shingles[start:end][inside]))
            share = common / len(size.shingles[template])
            if share >= LEAST_CONTAINED:
                # The template's place is where most of its shingles stand, not where the first one does.
                places = start + np.flatnonzero(inside) - bounds[text[window]]
                ends = np.searchsorted(places, places + len(size.shingles[template]) * 4 // 3 + 1)
                densest = int(np.argmax(ends - np.arange(len(places))))
                first, last = int(places[densest]), int(places[ends[densest] - 1]) + SHINGLE_WORDS - 1
                yield Notice(int(text[window]), size.names[template], common, share, first, last)


def names_in(texts: pa.Array) -> Iterator[Notice]:
    """Every short wording that names a license."""
    data, offsets = utf8_parts(texts)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        named = list(named_licenses(PLAIN[data[start:end]].tobytes()))
        if named:
            real = LOWERED[data[start:end]] != 32
            words = np.flatnonzero(real & ~np.append(False, real[:-1]))
            for name, begin, stop in named:
                first, last = int(np.searchsorted(words, begin)), int(np.searchsorted(words, stop)) - 1
                yield Notice(i, name, last - first + 1, 1.0, first, last)


def without_overlaps(notices: list[Notice]) -> Iterator[Notice]:
    """Of different licenses found at the same place, the one with the most in common."""
    for _, of_text in groupby(sorted(notices, key=lambda n: n.text), key=lambda n: n.text):
        held = list(of_text)
        owner = np.full(max(n.last for n in held) + 1, -1)
        names = sorted({n.license for n in held})
        for notice in sorted(held, key=lambda n: (-n.common, -n.share, n.license)):
            place, name = owner[notice.first : notice.last + 1], names.index(notice.license)
            if ((place == -1) | (place == name)).all():
                place[:] = name
                yield notice


def license_notices(
    documents: DataFrame, templates: dict[str, str] | None = None, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``(key, license, contained, first_word)``: the licenses that each whole text names or quotes in full.

    ``license`` is an SPDX name; it has no version where the text names none.  ``contained``
    is the largest share of the license's shingles found in one window, or 1 if it is named,
    and ``first_word`` where it first begins, counted in words from 0.  With ``templates``
    only those texts are looked for.  A null text gives no row.  Rows with equal keys are
    taken together.  Other columns are not read; an empty table gives an empty result.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("license", "string").add("contained", "double").add("first_word", "long")
    wanted = templates or full_texts()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = window_sizes(wanted)
        for batch in sliced(batches, "text"):
            found = list(notices_in(batch.column(1), sizes))
            if not templates:
                found = list(without_overlaps([*found, *names_in(batch.column(1))]))
            columns = [
                batch.column(0).take(pa.array([n.text for n in found], pa.int64())),
                pa.array([n.license for n in found], pa.string()),
                pa.array([n.share for n in found], pa.float64()),
                pa.array([n.first for n in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = rows.mapInArrow(scan, schema)
    best = found.groupBy("key", "license").agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    return best.withColumnRenamed("key", key)

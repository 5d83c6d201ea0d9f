"""Group near-duplicate documents: those that share most of their word shingles.

A document's set holds its distinct runs of five words.  Two documents are linked when
their sets overlap by at least 75 % of their union, and groups are connected components.

1. **Signatures.**  One-permutation hashing takes a single hash per shingle, deals the
   hashes into 128 bins and keeps the least of each.  Optimal densification fills an empty
   bin from a randomly chosen full one.  32 bands of four bins are the document's buckets:
   two sets that overlap by 75 % share none with a probability of 5 in a million.  Small
   sets, for which that does not hold, have buckets of single shingles that never fail.
2. **Stars.**  Documents with equal sets are one node.  In every bucket each node is paired
   with one center only, so a bucket of n nodes gives n - 1 pairs.  The exact overlap of
   the full sets decides about them.
3. **The rest.**  Where a bucket still holds nodes of several components, a link between
   two outer points of a star may be missing.  There, each node outside the bucket's largest
   component is compared with all nodes of other ones, on their full sets, inside the
   bucket's task.  The task returns only links that join two components, so n nodes give at
   most n - 1 of them, however many pairs it looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rankloom.llm.components import connected_components
from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import Units, byte_set, ragged, utf8_parts
from rankloom.session import cut_lineage, discard

SHINGLE_WORDS = 5
LEAST_OVERLAP = 75  # per cent of the union
BIN_BITS = 7
BINS = 1 << BIN_BITS
BAND_BINS = 4
BANDS = BINS // BAND_BINS
# Nodes of one bucket, and their shingles, that are compared with each other in one task.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 2_000_000
# Of two sets that overlap by 75 %, 96 bins agree on average, give or take 5.  Fewer than
# this many agree with a probability of about one in a million, unless the sets are small.
LEAST_BINS = 72
SMALL_SET = 32
# Sets up to this size also have buckets of single shingles.
INDEXED_SET = 20

BLANKS = b" \t\n\v\f\r"
SEPARATORS = byte_set(BLANKS)
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
EMPTY = ~np.uint64(0)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


POWERS = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
# For each bin, the order in which it looks for a full one.
SEARCH = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles; none without a word."""
    data, offsets = utf8_parts(texts)
    units = Units(LOWERED[data], offsets, SEPARATORS)
    words = [w.strip(BLANKS) for w in units.distinct.to_pylist()]
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    real = np.fromiter(map(len, words), np.int64, len(words))[units.codes] > 0
    stream = hashed[units.codes[real]]
    bounds = np.concatenate([[0], np.cumsum(real)])[units.bounds]
    runs = np.zeros(max(0, len(stream) - SHINGLE_WORDS + 1), np.uint64)
    for i, power in enumerate(POWERS):
        runs += stream[i : i + len(runs)] * power
    runs = mixed(runs)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        elif end > start:  # too few words: all of them are one shingle
            total = (stream[start:end] * POWERS[: end - start]).sum(keepdims=True)
            sets.append(mixed(total + np.uint64(end - start)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(keys, sketches)``: the BANDS buckets of each non-empty set, and one byte of each bin."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    place = np.repeat(np.arange(len(sets)) * BINS, sizes) + (flat >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.ones(len(flat), bool)
    first[1:] = place[1:] != place[:-1]  # sets are sorted, so a bin's least hash comes first
    least = np.full(len(sets) * BINS, EMPTY)
    least[place[first]] = flat[first]
    least = least.reshape(-1, BINS)
    dense = least.copy()
    for turn in range(BINS):
        row, column = np.nonzero(dense == EMPTY)
        if not len(row) or turn and not sizes.all():
            row, column = row[sizes[row] > 0], column[sizes[row] > 0]
        if not len(row):
            break
        dense[row, column] = least[row, SEARCH[column, turn]]
    bins = dense.reshape(len(sets), BANDS, BAND_BINS)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for i in range(BAND_BINS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bins[:, :, i])
    return keys.view(np.int64), (mixed(dense) >> np.uint64(56)).astype(np.uint8)


def least_shingles(found: np.ndarray) -> np.ndarray:
    """Buckets for a small set: any other one that overlaps with it enough has one in common.

    At most a quarter of a set can be missing in the other one, so of the least shingles, one
    more than that quarter, the two sets share at least the least common one.
    """
    return found[: len(found) // 4 + 1] if 0 < len(found) <= INDEXED_SET else found[:0]


def long_lists(rows: np.ndarray | list[np.ndarray]) -> pa.Array:
    """An Arrow array of lists of 64-bit numbers."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([*rows, np.zeros(0, rows[0].dtype if len(rows) else np.int64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def set_ids(sets: list[np.ndarray]) -> pa.Array:
    """An id for each set, equal for equal sets; null for an empty one."""
    return pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())


def with_signatures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with ``n_shingles``, ``set_id``, ``buckets`` and ``sketch``."""

    def sign(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        keys, sketches = signatures(sets)
        sizes = pa.array([len(s) for s in sets], pa.int64())
        buckets = long_lists([np.concatenate([k, least_shingles(s).view(np.int64)]) for k, s in zip(keys, sets, strict=True)])
        return [sizes, set_ids(sets), buckets, pa.array([s.tobytes() for s in sketches], pa.binary())]

    fields = StructType().add("n_shingles", "long").add("set_id", "binary").add("buckets", ArrayType(LongType())).add("sketch", "binary")
    return with_text_columns(documents, text, sign, fields, keep_text=False)


def full_sets(asked: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the ``asked`` nodes, from the texts of ``documents`` (``key``, ``text``)."""
    wanted = cut_lineage(nodes.join(asked, "node", "left_semi").select("key", "set_id", "node"), "wanted")
    texts = documents.select("key", "text").join(wanted.select("key").distinct(), "key", "left_semi")

    def cut(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts)
        return [set_ids(sets), long_lists(sets)]

    fields = StructType().add("set_id", "binary").add("shingles", ArrayType(LongType()))
    sets = with_text_columns(texts, "text", cut, fields, False)
    # Rows may share a key, with the same text or another one.
    found = sets.join(wanted, ["key", "set_id"]).select("node", "shingles").dropDuplicates(["node"])
    found = cut_lineage(found, "shingles")
    discard(wanted)
    return found


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose full ``sets`` overlap enough."""
    first, second = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    # A pair whose sizes differ too much is settled before the sets are compared.
    sized = F.least(F.size("set_a"), F.size("set_b")) * 100 >= F.greatest(F.size("set_a"), F.size("set_b")) * LEAST_OVERLAP
    joined = pairs.join(first, "a").join(second, "b")
    return joined.where(F.when(sized, both * 100 >= union * LEAST_OVERLAP).otherwise(False)).select("a", "b")


def sketch_rows(sketches: pa.Array) -> np.ndarray:
    """The sketches of a batch as rows of bytes."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(-1, BINS)


def likely_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sketches agree in at least ``LEAST_BINS`` bins, or that have a small set."""
    of_node = nodes.select("node", "sketch", "n_shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = (sketch_rows(batch.column(2)) == sketch_rows(batch.column(3))).sum(axis=1) >= LEAST_BINS
            yield batch.select(["a", "b"]).filter(pa.array(alike | (batch.column(4).to_numpy() < SMALL_SET)))

    joined = pairs.join(of_node.toDF("a", "one", "size_a"), "a").join(of_node.toDF("b", "two", "size_b"), "b")
    return joined.select("a", "b", "one", "two", F.least("size_a", "size_b").alias("size")).mapInArrow(compare, "a long, b long")


def joining_links(members: DataFrame) -> DataFrame:
    """``(a, b)``: links between nodes of different components of a bucket, enough to join all that are linked.

    ``members``: ``bucket``, ``node``, ``component``, ``buckets``, ``sketch``, ``shingles`` and,
    for the bucket, ``main`` (its largest component) and how many blocks its nodes outside
    ``main`` (``asking``) and all its nodes (``asked``) are dealt to.  Of any two components one
    lies outside ``main``, so only those nodes look for partners.  Two nodes are compared only
    in the first bucket that they share.
    """

    def every(blocks: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    def own(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    columns = ["bucket", "row", "column", "asks", "node", "component", "buckets", "sketch", "shingles"]
    seekers = members.where("component != main").withColumn("asks", F.lit(True))
    seekers = seekers.withColumn("row", own("asking")).withColumn("column", every("asked")).select(columns)
    others = members.withColumn("asks", F.lit(False)).withColumn("column", own("asked")).withColumn("row", every("asking"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        component = group["component"].to_numpy().copy()
        node, bucket, sketch = group["node"].to_numpy(), group["bucket"][0].as_py(), sketch_rows(group["sketch"])
        bands = group["buckets"].combine_chunks()
        sets = group["shingles"].combine_chunks()
        starts, size = sets.offsets.to_numpy()[:-1].astype(np.int64), sets.value_lengths().to_numpy().astype(np.int64)
        shingles = sets.values.to_numpy().view(np.uint64)
        first = bands.offsets.to_numpy()[:-1]
        common_bands = bands.values.to_numpy()[first[:, None] + np.arange(BANDS)]
        links = []
        for i in np.flatnonzero(asks):
            near = np.minimum(size[i], size) * 100 >= np.maximum(size[i], size) * LEAST_OVERLAP
            rest = np.flatnonzero(near & ~asks & (component != component[i]))
            shared = common_bands[rest] == common_bands[i]
            place = shared.argmax(axis=1)
            here = (common_bands[i, place] == bucket) | ~shared.any(axis=1)
            rest = rest[here]
            small = np.minimum(size[i], size[rest]) < SMALL_SET
            rest = rest[small | ((sketch[rest] == sketch[i]).sum(axis=1) >= LEAST_BINS)]
            if not len(rest):
                continue
            mine = shingles[starts[i] : starts[i] + size[i]]
            theirs = shingles[ragged(starts[rest], size[rest])]
            found = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            both = np.add.reduceat(found.astype(np.int64), np.cumsum(size[rest]) - size[rest])
            for j in rest[both * 100 >= (size[i] + size[rest] - both) * LEAST_OVERLAP]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((int(node[i]), int(node[j])))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    dealt = seekers.union(others.select(columns))
    return dealt.groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *carry, n_shingles, component_id, kept)``: one row per document.

    ``component_id`` is the smallest key that can be reached over links, and the document
    with that key is ``kept``.  Words are separated by ASCII white space, and A-Z count as
    a-z.  A text with fewer than five words is one shingle; a null text, or one without a
    word, has none and is linked with nothing.  Rows that repeat a key are each placed by
    their own text.  ``key`` is a whole number; a row without one is kept and has no
    component.  An empty table gives an empty result.  Columns not named in ``carry`` are
    not read.
    """
    carried = [f"c{i}" for i in range(len(carry))]
    rows = documents.select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in zip(carry, carried, strict=True)]
    )
    signed = cut_lineage(with_signatures(rows), "signatures")
    usable = signed.where("key is not null and n_shingles > 0")
    least = usable.groupBy("set_id").agg(F.min(F.struct("key", "n_shingles", "buckets", "sketch")).alias("least"))
    nodes = cut_lineage(least.select(F.monotonically_increasing_id().alias("node"), "set_id", "least.*"), "nodes")

    buckets = nodes.select(F.explode("buckets").alias("bucket"), "node")
    counted = buckets.groupBy("bucket").agg(F.min("node").alias("center"), F.count(F.lit(1)).alias("size"))
    centers = cut_lineage(counted.where("size > 1"), "centers")
    stars = buckets.join(centers, "bucket").where("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    likely = cut_lineage(likely_pairs(stars, nodes), "likely")
    sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, rows)
    found = cut_lineage(connected_components(confirmed_links(likely, sets)), "found")
    discard(likely, sets)

    # A bucket of two is settled: its only pair was a star.
    crowded = buckets.join(centers.where("size > 2").select("bucket"), "bucket").join(found, "node", "left")
    crowded = crowded.join(nodes.select("node", "n_shingles"), "node").withColumn("component", F.coalesce("component", "node"))
    parts = crowded.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = F.max(F.struct("n", "component", "shingles"))
    mixed_buckets = parts.groupBy("bucket").agg(largest.alias("largest"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))

    def blocks(n: F.Column, shingles: F.Column) -> F.Column:
        return F.ceil(F.greatest(n / BLOCK_NODES, shingles / BLOCK_SHINGLES))

    outer, outer_shingles = F.col("n") - F.col("largest.n"), F.col("shingles") - F.col("largest.shingles")
    mixed_buckets = cut_lineage(
        mixed_buckets.where(outer > 0).select(
            "bucket",
            F.col("largest.component").alias("main"),
            blocks(outer, outer_shingles).alias("asking"),
            blocks(F.col("n"), F.col("shingles")).alias("asked"),
        ),
        "mixed",
    )
    members = cut_lineage(crowded.join(mixed_buckets, "bucket").select("bucket", "node", "component", "main", "asking", "asked"), "members")
    sets = full_sets(members.select("node").distinct(), nodes, rows)
    compared = sets.join(nodes.select("node", "buckets", "sketch"), "node").join(members, "node")
    links = cut_lineage(joining_links(compared), "links")
    joined = cut_lineage(connected_components(links.union(found)), "joined")
    discard(centers, found, mixed_buckets, members, sets, links)

    of_component = joined.join(nodes.select("node", "key"), "node").groupBy("component").agg(F.min("key").alias("component_id"))
    least_key = joined.join(of_component, "component").select("node", "component_id")
    of_set = nodes.select("set_id", "node", "key").join(least_key, "node", "left")
    of_set = of_set.select("set_id", F.coalesce("component_id", "key").alias("component_id"))
    placed = signed.select("key", *carried, "n_shingles", "set_id").join(of_set, "set_id", "left")
    component_id = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return placed.select(
        F.col("key").alias(key),
        *[F.col(n).alias(c) for c, n in zip(carry, carried, strict=True)],
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("key").isNull() | (F.col("key") == component_id)).alias("kept"),
    )

"""Pack tokenised documents into as few sequences of a fixed length as possible.

Minimum bin slack: the next sequence begins with the longest piece left, and a subset-sum
table over the lengths still available (one bit per reachable sum) finds the combination
that fills it best.  Which pieces fill a sequence depends only on their lengths, of which
there are at most as many as a sequence has tokens.  So the plan is made once, from the
count of pieces of each length, and each combination is used as often as the counts allow.
The pieces then find their places in parallel, by their number among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.text_units import sliced
from rankloom.llm.token_ids import text_encoder, with_end_id
from rankloom.session import cut_lineage


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, with ``counts`` of each at hand.

    ``counts`` is in descending order of length; among equally full combinations, one
    that leaves the short pieces for later is found first.
    """
    reach, within = 1, (1 << (room + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length, count in counts.items():
        left, lot = min(count, room // length), 1
        while left > 0 and not reach >> room:
            lot = min(lot, left)
            steps.append((reach, length, lot))
            reach |= (reach << (length * lot)) & within
            left, lot = left - lot, lot * 2
        if reach >> room:
            break
    best, used = reach.bit_length() - 1, {}
    for before, length, lot in reversed(steps):
        if not before >> best & 1:
            best -= length * lot
            used[length] = used.get(length, 0) + lot
    return used


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(times, {length: pieces})``: the combinations that hold all pieces, and how often each is used."""
    left = dict(sorted(((n, c) for n, c in counts.items() if c), reverse=True))
    plan = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        used = fullest_combination(left, capacity - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // pieces for length, pieces in used.items())
        for length, pieces in used.items():
            left[length] -= times * pieces
            if not left[length]:
                del left[length]
        plan.append((times, used))
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """One row per combination and length: length, first piece, pieces, first sequence, offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, used in plan:
        offset = 0
        for length, pieces in sorted(used.items(), reverse=True):
            first = taken.get(length, 0)
            rows.append((length, first, pieces, sequence, offset))
            taken[length] = first + times * pieces
            offset += length * pieces
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each one's place in a sequence.

    Every row is placed once, repeated rows too, and a sequence's pieces stand without
    gaps from offset 0.  ``length`` must be from 1 to ``capacity``.  The other columns
    may hold anything, but must not be called ``sequence_id`` or ``offset``.  An empty
    table gives an empty one.
    """
    spark = pieces.sparkSession
    table = cut_lineage(
        pieces.select(
            F.struct("*").alias("row"),
            F.col(length).cast("int").alias("length"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("n"),
        ),
        "pieces",
    )
    shares = table.groupBy("length", "part").agg(F.count(F.lit(1)).alias("count"))
    counts = {r["length"]: r["total"] for r in shares.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"a piece must have from 1 to {capacity} tokens")
    places = spark.sparkContext.broadcast(_places(packing_plan(counts, capacity)))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = shares.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("n"))
    numbered = (
        table.withColumn("nth", in_part - 1)
        .join(begins, ["length", "part"])
        .select("row", F.col("length").cast("long"), (F.col("begin") + F.col("nth")).alias("nth"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length, first, count, sequence, offset = places.value.T
        # Lengths are below 2**20 and there are fewer than 2**43 pieces of one length.
        keys = by_length << 43 | first
        for batch in batches:
            lengths, nth = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = np.searchsorted(keys, lengths << 43 | nth, side="right") - 1
            nth = nth - first[at]
            found = [sequence[at] + nth // count[at], offset[at] + nth % count[at] * lengths]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x) for x in found]], names=["row", "sequence_id", "offset"]
            )

    schema = table.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def token_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """``(key, piece, start, length, ids)``: every whole text's ids and ``end_id``, cut to fit a sequence.

    Only a document of more than ``capacity`` ids is cut; all its pieces are full but the
    first, which may be shorter.  ``start`` counts the document's ids before the piece;
    ``ids`` is binary, four little-endian bytes an id.  A null text is empty, so it is the
    end id alone.  No other column is read.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            ids, offsets = with_end_id(*text_encoder(tokenizer).encode(batch.column(1)), end_id)
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            document = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            shorter = (capacity * pieces - sizes)[document]
            start = np.maximum(0, piece * capacity - shorter)
            length = (piece + 1) * capacity - shorter - start
            edges = np.append(offsets[document] + start, len(ids))
            columns = [
                batch.column(0).take(pa.array(document)),
                pa.array(piece, pa.int32()),
                pa.array(start),
                pa.array(length),
                pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(document), [None, pa.py_buffer(4 * edges), pa.py_buffer(ids.astype("<u4"))]
                ).cast(pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "piece", "start", "length", "ids"])

    schema = rows.select("key").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)

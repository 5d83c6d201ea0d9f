"""Write a corpus as files of coded token ids, in document order, and read them back.

A folder of ids is a Parquet table of blocks.  Each row holds whole documents in a row
(their keys and lengths) and one block of :mod:`rankloom.llm.id_codec` with their ids.
Spark commits the files, so a retried task leaves nothing half written, and any storage
that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.llm.id_codec import decode_ids, encode_ids
from rankloom.llm.text_units import sliced
from rankloom.llm.token_ids import text_encoder, with_end_id

# A block is closed once it holds this many ids; a document is never split.
BLOCK_IDS = 1 << 20
# Text encoded at a time.  The more, the fewer words are looked up again.
TEXT_BYTES = 4 << 20

BLOCKS = "part int, first long, n_ids long, keys array<long>, lengths array<long>, ids binary"


def write_token_ids(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text", key: str = "doc_id"
) -> None:
    """Encode every whole text, end it with ``end_id``, and write all ids in ascending ``key`` order.

    ``key`` is a whole number; rows without one come first, and repeated rows are written
    as often as they occur.  A null text is empty, so it holds just the end id.  No other
    column is read.  An empty table gives a folder without blocks.
    """
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        keys: list[pa.Array] = []
        parts: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            row = [[part], [first], [held], [pa.concat_arrays(keys).to_pylist()], [np.concatenate(lengths)]]
            row.append([encode_ids(np.concatenate(parts))])
            names = ["part", "first", "n_ids", "keys", "lengths", "ids"]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in sliced(batches, "text", TEXT_BYTES):
            ids, offsets = with_end_id(*text_encoder(tokenizer).encode(batch.column(1)), end_id)
            keys.append(batch.column(0))
            parts.append(ids)
            lengths.append(np.diff(offsets))
            held += len(ids)
            if held >= BLOCK_IDS:
                yield block()
                keys, parts, lengths, first, held = [], [], [], first + held, 0
        if keys:
            yield block()

    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``(key, start, ids)``: each document's ids, and how many ids stand before it in the corpus.

    ``ids`` is binary, four little-endian bytes an id.  A damaged block fails the job.
    """
    stored = spark.read.parquet(path)
    # One row per writing task: their number is set by the session, not by the data.
    totals = stored.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin"))
    placed = stored.join(F.broadcast(begins), "part").select(
        (F.col("begin") + F.col("first")).alias("start"), "keys", "lengths", "ids"
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, lengths, block in zip(*batch.columns, strict=True):
                ids = np.ascontiguousarray(decode_ids(block.as_py()), "<u4")
                ends = np.cumsum(lengths.values.to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                edges = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
                columns = [
                    keys.values,
                    pa.array(start.as_py() + begins),
                    pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, edges, pa.py_buffer(ids)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "start", "ids"])

    return placed.mapInArrow(documents, "key long, start long, ids binary").withColumnRenamed("key", key)

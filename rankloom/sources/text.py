"""Line-oriented text input and tables of lines.

Dumps and saved snapshots are folders of text files, plain or compressed (the codec
follows the file extension, e.g. ``.bz2`` or ``.gz``).  They are read into the same
shape as the line tables of a warehouse folder: ``(line_id, shard, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_id, shard, value)`` for every line of the text files under ``path``.

    ``shard`` is the file a line came from; ``line_id`` is unique and increases with
    the position of the line within its file.  Invalid UTF-8 is replaced by U+FFFD,
    as a reader over characters would see it.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("shard"),
        F.make_valid_utf8(F.col("value")).alias("value"),
    )


def files_version(spark: SparkSession, path: str) -> str:
    """A mark of the files under ``path`` that changes when one is added, removed or replaced.

    It covers their names, sizes and times; their contents are not read.
    """
    files = spark.read.format("binaryFile").load(path)
    marks = F.xxhash64("path", "length", "modificationTime")
    count, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(marks)).first()
    return f"{count}:{mixed}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a warehouse folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

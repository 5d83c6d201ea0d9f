"""Session helpers shared by every job: partition counts and lineage cuts.

Jobs never pick a machine-local folder for their intermediate state.  Lineage is
cut by writing tables into the folder the cluster names in ``spark.checkpoint.dir``,
so a lost executor only costs recomputation back to the last written table.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Folder, and name in the catalog if any, of each table that this process wrote here.
_written: WeakKeyDictionary[DataFrame, tuple[str, str | None]] = WeakKeyDictionary()


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of hash partitions used for page-keyed tables.

    It is the session's ``spark.sql.shuffle.partitions``, so tables written here are
    co-partitioned with the exchanges Spark plans for aggregations and joins.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, as the session names it.

    It is the context's checkpoint folder when one is set, else the
    ``spark.checkpoint.dir`` setting (which also works without a local SparkContext,
    e.g. over Spark Connect).  The folder must be on storage that every executor
    shares.  Nothing here invents one: without it the job stops with an explanation.
    """
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder on shared "
            "storage (HDFS, S3, ...) so iterative jobs can cut their lineage."
        )
    return configured


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet under the checkpoint folder and return it re-read.

    Like a reliable checkpoint this cuts the lineage and survives lost executors, but
    the files are columnar and compressed: later branches read only the columns they
    use (the node set reads page names, not link arrays), and repeated names cost
    little thanks to dictionary encoding.  The folder name is unique to this call.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/rankloom_{label}_{uuid.uuid4().hex[:16]}"
    df.write.parquet(path)
    table = spark.read.parquet(path)
    _written[table] = path, None
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`cut_lineage` or :func:`bucketed_table` returned in this run.

    Call it once everything that reads them has itself been written.  Other DataFrames
    are left alone.
    """
    for table in tables:
        path, name = _written.pop(table, (None, None))
        if path is None:
            continue
        spark = table.sparkSession
        if name is not None:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def bucketed_table(df: DataFrame, key: str, label: str, partitioned: bool = False) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` under the checkpoint folder and read it back.

    This cuts lineage like a checkpoint, and it also records the partitioning: a
    bucketed scan is hash-partitioned by ``key`` into ``spark.sql.shuffle.partitions``
    buckets, so joins with other such tables, and with exchanges on the same key,
    need no shuffle.  (A checkpoint of an adaptive plan forgets its partitioning.)
    The table name is unique to this call, and its files live beside the checkpoints.

    ``partitioned`` says that ``df`` already comes hash-partitioned by ``key`` into as
    many partitions (e.g. it is a join of such tables), so every task writes exactly
    one bucket file and no shuffle is needed.  Otherwise rows are first shuffled by
    ``key``, which keeps it at one file per bucket.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    name = f"rankloom_{label}_{uuid.uuid4().hex[:16]}"
    buckets = shuffle_partitions(spark)
    rows = df if partitioned else df.repartition(buckets, key)
    path = f"{base}/tables/{name}"
    rows.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    _written[table] = path, name
    return table

"""File-to-file jobs, as run in production: text in, text out.

* :func:`build_graph_files` — dump folder to the adjacency folder; returns ``N``.
* :func:`top_report_files` — a ranked snapshot folder to the report file.
* :func:`rank_dump_files` — dump folder (plain or compressed text) to the adjacency
  folder ``output``, ranked snapshots ``output0`` … ``output10`` and the report
  ``top100_Pages``.
* :func:`rank_graph_files` — a saved adjacency folder to ranked snapshots and report,
  with invalid lines quarantined first.
* :func:`resume_from_snapshot` — a ranked snapshot saved after step ``s`` to the
  remaining steps, snapshots and report.  A restart of this job continues from the
  newest step it finished itself for the same input, so a stop at any point costs at
  most one step and the final files are the same.

Quarantined lines are written as Parquet ``(line_id, shard, reason)`` under
``invalid_lines``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import rank as R
from rankloom.plans.dump import TOP_K, link_graph, parse_dump, rank_dump, rank_graph
from rankloom.session import cut_lineage
from rankloom.sources.sinks import write_adjacency, write_top_report
from rankloom.sources.snapshots import invalid_lines, valid_pages
from rankloom.sources.text import files_version, read_lines

REPORT_DIR = "top100_Pages"
QUARANTINE_DIR = "invalid_lines"


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark output (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(_join(path, "_SUCCESS"))
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _quarantine(lines: DataFrame, with_rank: bool, work_dir: str) -> None:
    invalid_lines(lines, with_rank).write.mode("overwrite").parquet(_join(work_dir, QUARANTINE_DIR))


def build_graph_files(spark: SparkSession, dump_path: str, adjacency_path: str) -> int:
    """Build the clean link graph of a dump folder, save it as adjacency text, return ``N``."""
    adjacency = cut_lineage(link_graph(parse_dump(read_lines(spark, dump_path))), "adjacency")
    write_adjacency(adjacency, adjacency_path)
    return adjacency.count()


def top_report_files(spark: SparkSession, ranked_path: str, work_dir: str, k: int = TOP_K) -> DataFrame:
    """Write the top-``k`` report of a saved ranked graph; invalid lines are quarantined."""
    lines = read_lines(spark, ranked_path)
    _quarantine(lines, True, work_dir)
    top = R.top_k_pages(valid_pages(lines, with_rank=True), k)
    write_top_report(top, _join(work_dir, REPORT_DIR))
    return top


def rank_dump_files(
    spark: SparkSession,
    dump_path: str,
    work_dir: str,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    k: int = TOP_K,
) -> DataFrame:
    """The whole job over a dump folder; returns the report rows ``(page, rank)``."""
    top, _ = rank_dump(read_lines(spark, dump_path), iterations, damping, k, work_dir=work_dir)
    return top


def rank_graph_files(
    spark: SparkSession,
    graph_path: str,
    work_dir: str,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    k: int = TOP_K,
) -> DataFrame:
    """Rank a saved adjacency folder, lists as written; returns the report rows."""
    lines = read_lines(spark, graph_path)
    _quarantine(lines, False, work_dir)
    run = rank_graph(valid_pages(lines, with_rank=False), iterations, damping, snapshot_dir=work_dir)
    top = R.top_k_pages(run.ranks, k)
    write_top_report(top, _join(work_dir, REPORT_DIR))
    return top


def resume_from_snapshot(
    spark: SparkSession,
    snapshot_path: str,
    work_dir: str,
    saved_step: int,
    final_step: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    k: int = TOP_K,
) -> DataFrame:
    """Continue a ranking run from ranks saved after ``saved_step``; returns the report rows.

    Snapshots of steps ``saved_step + 1`` … ``final_step`` go to ``output<step>`` in
    ``work_dir``.  Beside them, every step leaves its exact state in a folder named
    after the input's path and files, the saved step and the damping.  An earlier attempt
    with the same ones is continued from its newest complete state, so an input whose files
    were replaced starts anew; files of other runs in ``work_dir`` are never read.
    """
    version = files_version(spark, snapshot_path)
    task = hashlib.sha256(repr((snapshot_path.rstrip("/"), version, saved_step, damping)).encode()).hexdigest()[:16]
    state_dir, start = _join(work_dir, f"resume_state/{task}"), saved_step
    for step in range(final_step, saved_step, -1):
        if _complete(spark, _join(state_dir, f"step{step}")):
            start = step
            break
    if start == saved_step:
        lines = read_lines(spark, snapshot_path)
        _quarantine(lines, True, work_dir)
        ranks = valid_pages(lines, with_rank=True)
    else:
        ranks = spark.read.parquet(_join(state_dir, f"step{start}"))
    if start < final_step:
        steps = final_step - start
        ranks = rank_graph(ranks, steps, damping, snapshot_dir=work_dir, start_step=start, state_dir=state_dir).ranks
    top = R.top_k_pages(ranks, k)
    write_top_report(top, _join(work_dir, REPORT_DIR))
    return top

"""Jobs over saved text files of an earlier ranking run, held as line tables
(``line_id``, ``shard``, ``value``) in a warehouse folder:

* ``graph_snapshot``: a saved adjacency file, ``page~~link~~link``;
* ``rank_snapshot``: a ranked graph saved after step 7 of 10, ``page~~link~~…~~rank``.

Saved lists are ranked as written: a page's out-degree is the length of its list,
repeats and self-links included, and a share sent to a name without a line is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import rank as R
from rankloom.plans.dump import TOP_K, rank_graph
from rankloom.session import cut_lineage
from rankloom.sources.snapshots import invalid_lines, valid_pages
from rankloom.sources.text import read_table

GRAPH_TABLE = "graph_snapshot"
RANK_TABLE = "rank_snapshot"
RESUME_FROM_STEP = 7  # the saved ranks are those after this step
FINAL_STEP = 10


def _saved_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_pages(read_table(spark, tables_dir, GRAPH_TABLE), with_rank=False)


def _saved_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_pages(read_table(spark, tables_dir, RANK_TABLE), with_rank=True)


def invalid_graph_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, shard, reason)``: saved adjacency lines the ranking must not use."""
    return invalid_lines(read_table(spark, tables_dir, GRAPH_TABLE), with_rank=False)


def invalid_rank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, shard, reason)``: saved rank lines a restart must not use."""
    return invalid_lines(read_table(spark, tables_dir, RANK_TABLE), with_rank=True)


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, out_degree, is_dangling)`` for every page of the saved graph."""
    return R.out_degrees(_saved_graph(spark, tables_dir))


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, links, rank)``: the saved graph with every page at the starting rank 1/N."""
    graph = _saved_graph(spark, tables_dir)
    table, num_pages = R.prepare_graph(graph)
    return R.init_ranks(table, num_pages)


def rank_saved_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank)``: ten PageRank steps over the saved graph, lists ranked as written."""
    run = rank_graph(_saved_graph(spark, tables_dir))
    return run.ranks.select("page", "rank")


def resume_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank)``: steps 8 to 10 from the ranks saved after step 7."""
    run = rank_graph(_saved_ranks(spark, tables_dir), iterations=FINAL_STEP - RESUME_FROM_STEP, start_step=RESUME_FROM_STEP)
    return run.ranks.select("page", "rank")


def top_pages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank)``: the 101 highest saved ranks, best first, ties by page."""
    return R.top_k_pages(_saved_ranks(spark, tables_dir), TOP_K)


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(num_pages, n_dangling, dangling_mass, total_rank)`` of the saved ranks."""
    return R.dangling_summary(_saved_ranks(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, contrib)``: each saved rank split over its page's link list."""
    return R.rank_contributions(_saved_ranks(spark, tables_dir))


def sum_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, in_sum)``: the total share every linked name receives."""
    return R.sum_inbound(R.rank_contributions(_saved_ranks(spark, tables_dir)))


def attach_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, links, rank, in_sum)``: every saved page with the rank it receives."""
    ranked = _saved_ranks(spark, tables_dir)
    return R.attach_inbound(ranked, R.sum_inbound(R.rank_contributions(ranked)))


def _one_step(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ranked = cut_lineage(_saved_ranks(spark, tables_dir), "ranked")
    return ranked, R.pagerank_step(ranked)


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank)``: one synchronous update of the saved ranks."""
    _, after = _one_step(spark, tables_dir)
    return after.select("page", "rank")


def sample_rank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank, delta)``: new rank and signed change for a random 0.2% of pages."""
    before, after = _one_step(spark, tables_dir)
    return R.sample_rank_deltas(before, after)


__all__ = [
    "attach_inbound",
    "dangling_mass",
    "init_ranks",
    "invalid_graph_lines",
    "invalid_rank_lines",
    "out_degrees",
    "pagerank_step",
    "rank_contributions",
    "rank_saved_graph",
    "resume_ranking",
    "sample_rank_deltas",
    "sum_inbound",
    "top_pages_report",
]

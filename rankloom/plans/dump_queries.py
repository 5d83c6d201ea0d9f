"""Jobs over a warehouse folder's ``page_dump`` table (one row per dump line:
``line_id``, ``shard``, ``value``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame over the whole
table.  Ranking jobs run their steps eagerly (each step is checkpointed) and return
the final, lazily evaluated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.body_text import body_text, distinct_words
from rankloom.functions.tag_soup import soup_links
from rankloom.operators import graph as G
from rankloom.operators import rank as R
from rankloom.operators import structure
from rankloom.operators.extract import extract_body_links as parse_records
from rankloom.operators.extract import link_occurrences
from rankloom.operators.records import rejected_lines, split_page_records
from rankloom.operators.search import top_pages_by_word
from rankloom.plans import dump as D
from rankloom.session import cut_lineage
from rankloom.sources.text import read_table

DUMP_TABLE = "page_dump"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DUMP_TABLE)


def dump_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, page, html)``: every dump line that forms an acceptable page record."""
    return split_page_records(_lines(spark, tables_dir))


def rejected_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, shard, reason)``: the dump lines that never become page records."""
    return rejected_lines(_lines(spark, tables_dir))


def extract_body_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, page, well_formed, hrefs)``: strict-XML parse of every record."""
    return parse_records(split_page_records(_lines(spark, tables_dir)))


def dump_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, n_records)``: the node set and how many records carry each name."""
    return G.dump_nodes(split_page_records(_lines(spark, tables_dir)))


def count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(num_pages)``: the exact node count N used by every ranking step."""
    return G.count_pages(G.distinct_pages(split_page_records(_lines(spark, tables_dir))))


def dump_link_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, n)``: raw link occurrences per source and resolved target, before cleaning."""
    return G.occurrence_counts(link_occurrences(extract_body_links(spark, tables_dir)))


def dump_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)``: the clean edge set of the dump's link graph."""
    return D.dump_edges(D.parse_dump(_lines(spark, tables_dir)))


def missing_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dst, n_links, n_sources)``: link targets the dump points to but does not contain."""
    parsed = D.parse_dump(_lines(spark, tables_dir))
    counts = G.occurrence_counts(link_occurrences(parsed))
    return G.missing_link_targets(counts, G.distinct_pages(parsed))


def build_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, links)``: the cleaned directed graph, one adjacency row per page."""
    return D.link_graph(D.parse_dump(_lines(spark, tables_dir)))


def unlinked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, reason)``: nodes without any out-link and why they have none."""
    return G.unlinked_pages(D.page_stats(D.parse_dump(_lines(spark, tables_dir))))


def graph_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts from dump lines to clean edges, dangling and unreached pages."""
    lines = _lines(spark, tables_dir)
    return D.cleaning_report(lines, D.parse_dump(lines))


def dump_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, out_degree, rank)``: every page's rank after ten PageRank steps."""
    adjacency = D.link_graph(D.parse_dump(_lines(spark, tables_dir)))
    return D.rank_graph(adjacency, partitioned=True).ranks.select("page", "out_degree", "rank")


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank)``: the whole job's report, the 101 highest-ranked pages."""
    top, _ = D.rank_dump(_lines(spark, tables_dir))
    return top


def rank_deltas_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(step, l1_change, max_change, rank_sum)``: how far ranks move at each step."""
    adjacency = D.link_graph(D.parse_dump(_lines(spark, tables_dir)))
    return D.rank_graph(adjacency, track_changes=True, partitioned=True).changes


def pagerank_keep_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, in_dump, rank)``: ranks when link targets outside the dump are kept as dangling pages."""
    parsed = D.parse_dump(_lines(spark, tables_dir))
    graph = G.adjacency_with_missing(G.distinct_pages(parsed), link_occurrences(parsed))
    graph = cut_lineage(graph, "graph")
    run = D.rank_graph(graph.select("page", "links"))
    return run.ranks.join(graph.select("page", "in_dump"), "page").select("page", "in_dump", "rank")


def recover_lost_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, targets, n_links)``: edges lost because a link writes the page's name differently."""
    parsed = D.parse_dump(_lines(spark, tables_dir))
    nodes = cut_lineage(G.distinct_pages(parsed), "nodes")
    counts = cut_lineage(G.occurrence_counts(link_occurrences(parsed)), "counts")
    meant = cut_lineage(G.recoverable_targets(counts, nodes), "meant")
    return G.recovered_links(counts, meant, G.clean_edges(counts, nodes))


def salvage_malformed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, n_links)``: edges to regain by reading malformed pages as HTML instead of XML."""
    records = parse_records(split_page_records(_lines(spark, tables_dir)), keep=("html",))
    salvaged = soup_links(F.when(~F.col("well_formed"), F.col("html")))
    parsed = cut_lineage(records.select("page", "hrefs", salvaged.alias("salvaged")), "parsed")
    nodes = cut_lineage(G.distinct_pages(parsed), "nodes")
    counts = G.occurrence_counts(link_occurrences(parsed.select("page", F.col("salvaged").alias("hrefs"))))
    return G.salvaged_links(counts, G.clean_edges(link_occurrences(parsed), nodes), nodes)


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, position, page, rank, n_pages)``: for every word, the ten highest-ranked pages that use it.

    A page uses the words of its name and of the body text of its well-formed records.
    """
    records = parse_records(split_page_records(_lines(spark, tables_dir)), keep=("html",))
    words = distinct_words(F.concat_ws(" ", "page", body_text(F.col("html"))))
    parsed = cut_lineage(records.select("page", "hrefs", words.alias("words")), "parsed")
    ranks = D.rank_graph(D.link_graph(parsed), partitioned=True).ranks
    return top_pages_by_word(parsed, ranks)


def explain_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, rank, n_inlinks, link_rank, top_source, top_amount)``: which links made each final rank."""
    adjacency = cut_lineage(D.link_graph(D.parse_dump(_lines(spark, tables_dir))), "adjacency")
    steps: list[DataFrame] = []
    ranks = R.pagerank(adjacency, on_step=lambda step, ranks, stats: steps.append(ranks), keep_steps=True)
    before = steps[-2] if len(steps) > 1 else ranks  # an empty graph takes no steps
    return R.explained_ranks(ranks, R.inbound_amounts(adjacency, before))


def link_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, component, component_size, region)``: which pages reach each other, and how the rest hangs on to the core."""
    return structure.link_structure(D.link_graph(D.parse_dump(_lines(spark, tables_dir))))


__all__ = [
    "build_link_graph",
    "count_pages",
    "dump_edges",
    "dump_link_occurrences",
    "dump_nodes",
    "dump_page_records",
    "dump_pagerank",
    "explain_ranks",
    "extract_body_links",
    "graph_cleaning_report",
    "link_structure",
    "missing_link_targets",
    "pagerank_keep_missing",
    "rank_deltas_by_step",
    "rank_pages",
    "recover_lost_links",
    "rejected_dump_lines",
    "salvage_malformed_pages",
    "search_pages",
    "unlinked_pages",
]

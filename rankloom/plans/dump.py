"""Whole-dump compositions: from dump lines to the clean graph, its audit and ranks.

Every composition parses the dump exactly once.  :func:`parse_dump` checkpoints the
parsed records without their HTML (names, flags and raw hrefs only), so the branches
that follow (node set, links, statistics) read a table that is a small fraction of
the dump instead of scanning and parsing the pages again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.operators import graph as G
from rankloom.operators import rank as R
from rankloom.operators.extract import extract_body_links, link_occurrences
from rankloom.operators.records import split_page_records
from rankloom.session import cut_lineage, discard
from rankloom.sources.sinks import write_adjacency, write_ranked, write_top_report

TOP_K = 101  # rows in the "top 100" report: the count runs one past 100 before stopping

CHANGES_SCHEMA = "step INT, l1_change DOUBLE, max_change DOUBLE, rank_sum DOUBLE"


def parse_dump(lines: DataFrame) -> DataFrame:
    """``(line_id, page, well_formed, hrefs)`` for every record, checkpointed once."""
    return cut_lineage(extract_body_links(split_page_records(lines)), "parsed")


def dump_edges(parsed: DataFrame) -> DataFrame:
    """``(src, dst)``: the clean edge set of a parsed dump.

    The node set is written out first, so the skewed join on the target can be split.
    """
    return G.clean_edges(link_occurrences(parsed), cut_lineage(G.distinct_pages(parsed), "nodes"))


def link_graph(parsed: DataFrame) -> DataFrame:
    """``(page, links)``: one adjacency row per node of a parsed dump."""
    return G.build_adjacency(G.distinct_pages(parsed), dump_edges(parsed))


def page_stats(parsed: DataFrame) -> DataFrame:
    """Per-node record and link statistics of a parsed dump (see ``page_link_stats``)."""
    counts = G.occurrence_counts(link_occurrences(parsed))
    return G.page_link_stats(parsed, counts, cut_lineage(G.distinct_pages(parsed), "nodes"))


def cleaning_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row of counts that audits how the dump shrinks into the clean graph."""
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias("n_empty_lines"),
    )
    graph_counts = G.cleaning_totals(page_stats(parsed))
    columns = [
        "n_lines",
        "n_empty_lines",
        "n_records",
        "n_malformed",
        "n_nodes",
        "n_links",
        "n_self_links",
        "n_missing_targets",
        "n_edges",
        "n_dangling",
        "n_no_inlinks",
    ]
    # Two one-row partial results, each with zeros in the other's columns, summed.
    both = line_counts.unionByName(graph_counts, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


@dataclass
class RankRun:
    """Result of ranking a dump: final ranks, the page count and per-step changes."""

    ranks: DataFrame  # (page, out_degree, rank)
    num_pages: int
    changes: DataFrame | None = None  # (step, l1_change, max_change, rank_sum), one row per step
    samples: DataFrame | None = None  # (step, page, rank, delta) for a sample of pages per step


def rank_graph(
    adjacency: DataFrame,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    snapshot_dir: str | None = None,
    track_changes: bool = False,
    start_step: int = 0,
    prepared: tuple[DataFrame, int] | None = None,
    compact_ids: bool = False,
    sample_rate: float | None = None,
    partitioned: bool = False,
    state_dir: str | None = None,
) -> RankRun:
    """Rank ``(page, links[, rank])`` and optionally save text snapshots of every step.

    With ``snapshot_dir`` the ranked graph is written as ``output<s>`` under it after
    every step ``s``, counted from ``start_step``; a fresh run (``start_step`` 0) also
    writes the start as ``output0``.  With ``track_changes`` the run also returns one
    row per step with the L1 and largest rank change and the rank total.

    With ``sample_rate`` the run also returns, for every step, the new rank and its
    change for a deterministic sample of pages (see ``sample_rank_deltas``); the
    table is lazy and reads the per-step rank tables, so the loop does no extra work.

    ``partitioned`` says ``adjacency`` is already hash-partitioned by page (as
    :func:`link_graph` output is), which saves a shuffle of the graph.

    ``compact_ids`` ranks by 64-bit page ids instead of names (see ``compact_graph``).
    Results are the same; with long names and many steps, the smaller scans and shuffles
    of each step can outweigh the one-off mapping.

    ``state_dir`` also gets the ranked graph of every step as Parquet, in ``step<s>``:
    unlike the text snapshots it keeps any page name exactly, so a run can restart from it.
    """
    is_own = prepared is None
    prepared = prepared if prepared is not None else R.prepare_graph(adjacency, partitioned)
    table, num_pages = prepared
    names = None
    if compact_ids and num_pages > 0:
        id_table, names = R.compact_graph(table)
        prepared = (id_table, num_pages)
    history: list[R.StepStats] = []
    sampled: list[DataFrame] = []
    previous: list[DataFrame] = []

    def named(ranks: DataFrame) -> DataFrame:
        """``(page, links, out_degree, rank)`` with page names, from ranks keyed either way."""
        if names is None:
            return table.select("page", "links").join(ranks, "page")
        by_id = ranks.select(F.col("page").alias("page_id"), "out_degree", "rank")
        return names.select("page_id", "page", "links").join(by_id, "page_id").drop("page_id")

    def on_step(step: int, ranks: DataFrame, stats: R.StepStats) -> None:
        if snapshot_dir is not None and (step > 0 or start_step == 0):
            write_ranked(named(ranks), f"{snapshot_dir.rstrip('/')}/output{start_step + step}")
        if state_dir is not None and step > 0:
            named(ranks).write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/step{start_step + step}")
        if step > 0:
            history.append(stats)
            if sample_rate is not None:
                if names is None:
                    deltas = R.sample_rank_deltas(previous[-1], ranks, sample_rate)
                else:  # the same pages are drawn, by name
                    drawn = names.where(R.sampled(F.col("page"), sample_rate)).select(F.col("page_id").alias("page"))
                    deltas = R.sample_rank_deltas(previous[-1], ranks.join(drawn, "page"), rate=1.0)
                sampled.append(deltas.select(F.lit(start_step + step).alias("step"), "page", "rank", "delta"))
        previous[:] = [ranks]

    keep_steps = sample_rate is not None  # samples are read from them later
    ranks = R.pagerank(adjacency, iterations, damping, on_step=on_step, prepared=prepared, keep_steps=keep_steps)
    if names is not None:
        discard(prepared[0])
        ranks = named(ranks).select("page", "out_degree", "rank")
    elif is_own and num_pages > 0:
        discard(table)
    changes = None
    if track_changes:
        rows = [(start_step + h.step, h.l1_change, h.max_change, h.rank_sum) for h in history]
        changes = ranks.sparkSession.createDataFrame(rows, CHANGES_SCHEMA)
    samples = None
    if sampled:
        samples = sampled[0]
        for more in sampled[1:]:
            samples = samples.unionByName(more)
        if names is not None:
            by_id = samples.withColumnRenamed("page", "page_id")
            samples = by_id.join(names.select("page_id", "page"), "page_id").select("step", "page", "rank", "delta")
    return RankRun(ranks, num_pages, changes, samples)


def rank_dump(
    lines: DataFrame,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    k: int = TOP_K,
    work_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The whole job: dump lines to ``(top, ranks)``.

    With ``work_dir`` it also leaves the job's files there: the adjacency in
    ``output``, the ranked graph after the start and each step in ``output0`` to
    ``output10``, the report in ``top100_Pages`` (one file, ``page   rank``), and the
    per-step rank changes of a 0.2% sample of pages in ``rank_samples`` (Parquet).
    """
    adjacency = link_graph(parse_dump(lines))
    if work_dir is not None:
        adjacency = cut_lineage(adjacency, "adjacency")
        write_adjacency(adjacency, f"{work_dir.rstrip('/')}/output")
    sample_rate = R.SAMPLE_RATE if work_dir is not None else None
    run = rank_graph(
        adjacency, iterations, damping, snapshot_dir=work_dir, sample_rate=sample_rate, partitioned=work_dir is None
    )
    top = R.top_k_pages(run.ranks, k)
    if work_dir is not None:
        write_top_report(top, f"{work_dir.rstrip('/')}/top100_Pages")
        if run.samples is not None:
            run.samples.write.mode("overwrite").parquet(f"{work_dir.rstrip('/')}/rank_samples")
    return top, run.ranks

"""PageRank with dangling-page redistribution.

One synchronous step updates every page ``p`` at once::

    r'(p) = (1 - d) / N + d * (S(p) + D / N)

where ``S(p)`` sums ``r(q) * c / outdeg(q)`` over pages ``q`` whose link list names
``p`` ``c`` times, ``D`` is the total rank of pages with an empty list (taken from the
same vector ``r``, no lag), ``N`` the page count and ``d`` the damping (0.85).  A
share sent to a name that is not a page is lost.  Starting from ``1/N`` on a clean
graph the ranks always sum to 1; they are never renormalised.

Execution plan of :func:`pagerank` (per step, at any scale):

* The static graph ``(page, links, out_degree)`` is written once as a table bucketed
  by ``page`` in the checkpoint folder.  It never moves again.
* Ranks ``(page, out_degree, rank)`` are written after every step as a table with
  the same buckets, so joining them to the graph needs no exchange, and the sums
  of shares arrive already partitioned to meet them.
* The only shuffle is the per-target sum of shares.  It combines map-side, so a
  heavily linked page moves as one partial sum per map task, whatever its in-degree.
* ``D`` for the next step is observed while the new ranks are written, so a step
  is exactly one Spark job, and only a handful of numbers reach the driver.

Both tables live on the shared checkpoint storage (``spark.checkpoint.dir``), so a
lost executor costs at most one step of recomputation, and the plan of every step
has constant size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rankloom.session import bucketed_table, cut_lineage, discard

DAMPING = 0.85  # probability of following a link; 0.15 is the jump probability
SAME_AMOUNT = 1e-9  # relative difference up to which two amounts of rank count as equal
ITERATIONS = 10  # number of synchronous steps, with no convergence test


def _jump(damping: float) -> float:
    # 1 - 0.85 is 0.15000000000000002 in binary floating point; rounding keeps the
    # jump probability at the decimal value the formula states.
    return round(1.0 - damping, 12)


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """``(page, out_degree, is_dangling)``: the length of each page's link list."""
    degree = F.size("links")
    return adjacency.select("page", degree.alias("out_degree"), (degree == 0).alias("is_dangling"))


def init_ranks(adjacency: DataFrame, num_pages: int) -> DataFrame:
    """``(page, links, rank)`` with every page at ``1/N``."""
    if num_pages <= 0:
        return adjacency.select("page", "links", F.lit(None).cast("double").alias("rank")).limit(0)
    return adjacency.select("page", "links", F.lit(1.0 / num_pages).alias("rank"))


def rank_contributions(ranked: DataFrame) -> DataFrame:
    """``(src, dst, contrib)``: each page's rank split over its link list.

    A name listed ``c`` times in a list of length ``L`` receives ``rank * c / L``.
    Dangling pages give no rows; names that are not pages (and the page itself) do.
    """
    # Repeats are counted inside each list, so nothing is shuffled: in a sorted list, a repeat
    # follows its equal.  There are few, so each name is looked up among them quickly.
    ordered = ranked.where(F.size("links") > 0).withColumn("_sorted", F.sort_array("links"))
    repeats = F.filter("_sorted", lambda name, i: name == F.get("_sorted", i - 1))
    sending = ordered.select(
        F.col("page").alias("src"),
        "rank",
        F.size("links").alias("_len"),
        repeats.alias("_repeats"),
        F.explode(F.array_distinct("_sorted")).alias("dst"),
    )
    times = 1 + F.size(F.filter("_repeats", lambda name: name == F.col("dst")))
    return sending.select("src", "dst", (F.col("rank") * times / F.col("_len")).alias("contrib"))


# Parts of rank are added up as whole numbers of 2**-52, and of 2**-84 for what is left.
COARSE, FINE = 2.0**52, 2.0**32


def steady_sum(amount: F.Column) -> F.Column:
    """The sum of parts of rank, the same to the last bit in whatever order they arrive.

    Whole numbers are summed, so pages with the same in-links get exactly the same rank, however
    the links are spread over partitions.
    """
    coarse = F.floor(amount * COARSE)
    fine = F.floor((amount * COARSE - coarse) * FINE)
    return (F.sum(coarse) + F.sum(fine) / FINE) / COARSE


def sum_inbound(contribs: DataFrame) -> DataFrame:
    """``(page, in_sum)``: total share received by every name that receives any."""
    return contribs.groupBy(F.col("dst").alias("page")).agg(steady_sum(F.col("contrib")).alias("in_sum"))


def attach_inbound(ranked: DataFrame, inbound: DataFrame) -> DataFrame:
    """``(page, links, rank, in_sum)``: every page with the rank it receives, 0.0 if none."""
    joined = ranked.join(inbound, "page", "left")
    return joined.select("page", "links", "rank", F.coalesce(F.col("in_sum"), F.lit(0.0)).alias("in_sum"))


def dangling_summary(ranked: DataFrame) -> DataFrame:
    """One row ``(num_pages, n_dangling, dangling_mass, total_rank)`` of a ranked graph."""
    dangling = F.size("links") == 0
    return ranked.agg(
        F.count(F.lit(1)).cast("bigint").alias("num_pages"),
        F.count_if(dangling).cast("bigint").alias("n_dangling"),
        F.coalesce(F.sum(F.when(dangling, F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
    )


def updated_rank(in_sum: F.Column, num_pages: int, dangling_mass: float, damping: float = DAMPING) -> F.Column:
    """The update formula as a column, with ``N`` and ``D`` folded into literals."""
    return F.lit(_jump(damping) / num_pages) + F.lit(damping) * (
        F.coalesce(in_sum, F.lit(0.0)) + F.lit(dangling_mass / num_pages)
    )


def pagerank_step(ranked: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous update of ``(page, links, rank)``: returns ``(page, links, rank)``.

    ``N`` and the dangling mass ``D`` (same vector, no lag) are taken with one
    aggregate; ``in_sum`` is the rank a page receives (as :func:`sum_inbound`, summed
    per link occurrence) and 0 for pages that receive nothing.  For many steps use
    :func:`pagerank`, which keeps the graph in place between steps.
    """
    totals = dangling_summary(ranked).first()
    num_pages = int(totals["num_pages"])
    if num_pages == 0:
        return ranked.select("page", "links", "rank")
    # Per-occurrence shares summed by target: one shuffle, combined map-side.
    shares = ranked.where(F.size("links") > 0).select(
        F.explode("links").alias("page"), (F.col("rank") / F.size("links")).alias("share")
    )
    attached = attach_inbound(ranked, shares.groupBy("page").agg(steady_sum(F.col("share")).alias("in_sum")))
    new_rank = updated_rank(F.col("in_sum"), num_pages, float(totals["dangling_mass"]), damping)
    return attached.select("page", "links", new_rank.alias("rank"))


def _advance(graph: DataFrame, ranks: DataFrame, num_pages: int, dangling_mass: float, damping: float) -> DataFrame:
    shares = ranks.where(F.col("out_degree") > 0).select(
        "page", (F.col("rank") / F.col("out_degree")).alias("share")
    )
    # Both sides are bucketed by page: a hash join per bucket, with no exchange, no
    # sort and no broadcast of a table that grows with the page count.
    sending = graph.where(F.col("out_degree") > 0).select("page", "links").join(shares.hint("shuffle_hash"), "page")
    inbound = sending.select(F.explode("links").alias("dst"), "share").groupBy("dst")
    inbound = inbound.agg(steady_sum(F.col("share")).alias("in_sum"))
    joined = ranks.join(inbound.hint("shuffle_hash"), F.col("page") == F.col("dst"), "left")
    return joined.select(
        "page",
        "out_degree",
        updated_rank(F.col("in_sum"), num_pages, dangling_mass, damping).alias("rank"),
        F.col("rank").alias("_previous"),
    )


@dataclass(frozen=True)
class StepStats:
    """Totals of one rank vector, observed while it is written (no extra pass)."""

    step: int
    dangling_mass: float  # D: total rank of pages with an empty list
    rank_sum: float
    l1_change: float  # sum over pages of |r_step - r_(step-1)|; 0 for the start
    max_change: float


def _write_ranks(ranks: DataFrame, step: int) -> tuple[DataFrame, StepStats]:
    dangling = F.col("out_degree") == 0
    change = F.abs(F.col("rank") - F.col("_previous"))
    observation = Observation(f"pagerank_{step}_{uuid.uuid4().hex}")
    observed = ranks.observe(
        observation,
        F.coalesce(F.sum(F.when(dangling, F.col("rank"))), F.lit(0.0)).alias("dangling_mass"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        F.coalesce(F.sum(change), F.lit(0.0)).alias("l1_change"),
        F.coalesce(F.max(change), F.lit(0.0)).alias("max_change"),
    )
    table = bucketed_table(observed.select("page", "out_degree", "rank"), "page", "ranks", partitioned=True)
    totals = observation.get
    return table, StepStats(
        step,
        float(totals["dangling_mass"]),
        float(totals["rank_sum"]),
        float(totals["l1_change"]),
        float(totals["max_change"]),
    )


StepHook = Callable[[int, DataFrame, StepStats], None]


def prepare_graph(graph: DataFrame, partitioned: bool = False) -> tuple[DataFrame, int]:
    """Write ``(page, links[, rank])`` as a page-bucketed table and count its pages.

    ``partitioned`` says the graph already arrives hash-partitioned by page (as the
    output of :func:`~rankloom.operators.graph.build_adjacency` does), which saves a
    full shuffle of the graph before the write.
    """
    cols = ["page", "links", F.size("links").alias("out_degree")]
    if "rank" in graph.columns:
        cols.append("rank")
    table = bucketed_table(graph.select(*cols), "page", "graph", partitioned=partitioned)
    return table, table.count()


def compact_graph(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Re-key a prepared graph by 64-bit page ids: returns ``(id_table, names)``.

    ``id_table`` is ``(page BIGINT, links ARRAY<BIGINT>, out_degree[, rank])``
    bucketed by id, ready for :func:`pagerank`; ``names`` is ``(page_id, page,
    links[, rank])`` bucketed by id, for turning results back into names.  Links to
    names that are not pages are left out of the id lists (their shares are lost
    either way) while ``out_degree`` keeps the written length, so ranks are unchanged.

    On a large graph each step then scans 8-byte ids instead of names and shuffles
    id-keyed partial sums, several times less data per step; the mapping itself is
    one join on the target (skew-split by adaptive execution) and one grouping.
    """
    extra = ["rank"] if "rank" in table.columns else []
    named = bucketed_table(
        table.select("page", "links", "out_degree", *extra).withColumn("page_id", F.monotonically_increasing_id()),
        "page_id",
        "names",
    )
    targets = named.select(F.col("page").alias("dst"), F.col("page_id").alias("dst_id"))
    occurrences = named.where(F.col("out_degree") > 0).select("page_id", F.explode("links").alias("dst"))
    lists = occurrences.join(targets, "dst").groupBy("page_id").agg(F.collect_list("dst_id").alias("id_links"))
    joined = named.join(lists, "page_id", "left")
    id_table = bucketed_table(
        joined.select(
            F.col("page_id").alias("page"),
            F.coalesce(F.col("id_links"), F.array().cast("array<bigint>")).alias("links"),
            "out_degree",
            *extra,
        ),
        "page",
        "graph",
        partitioned=True,
    )
    return id_table, named


def pagerank(
    graph: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    on_step: StepHook | None = None,
    prepared: tuple[DataFrame, int] | None = None,
    keep_steps: bool = False,
) -> DataFrame:
    """Run ``iterations`` synchronous steps over ``(page, links[, rank])``.

    Without a ``rank`` column every page starts at ``1/N``; with one, the run resumes
    from those ranks.  ``out_degree`` is the length of the list as given, so a saved
    list with repeats or unknown names ranks as written.  ``on_step(step, ranks,
    stats)`` is called with the written ranks after the start (step 0) and after each
    step, for snapshots or diagnostics.  Returns ``(page, out_degree, rank)``.

    Each step is one Spark job: the write of the new ranks, during which the dangling
    mass for the next step and the step's change totals are observed.  The ranks of a step are
    deleted after the next one, unless ``keep_steps`` says that they are still read later.
    """
    table, num_pages = prepared if prepared is not None else prepare_graph(graph)
    if num_pages == 0:
        return table.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0)
    start = F.col("rank") if "rank" in table.columns else F.lit(1.0 / num_pages)
    ranks, stats = _write_ranks(
        table.select("page", "out_degree", start.alias("rank"), start.alias("_previous")), 0
    )
    if on_step is not None:
        on_step(0, ranks, stats)
    for step in range(1, iterations + 1):
        before = ranks
        ranks, stats = _write_ranks(_advance(table, before, num_pages, stats.dangling_mass, damping), step)
        if on_step is not None:
            on_step(step, ranks, stats)
        if not keep_steps:
            discard(before)
    if prepared is None:
        discard(table)
    return ranks


def rank_changes(before: DataFrame, after: DataFrame, step: int) -> DataFrame:
    """One row ``(step, l1_change, max_change, rank_sum)`` between two rank vectors."""
    joined = before.select("page", F.col("rank").alias("_old")).join(after.select("page", "rank"), "page")
    change = F.abs(F.col("rank") - F.col("_old"))
    return joined.agg(
        F.lit(step).cast("int").alias("step"),
        F.coalesce(F.sum(change), F.lit(0.0)).alias("l1_change"),
        F.coalesce(F.max(change), F.lit(0.0)).alias("max_change"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
    )


SAMPLE_RATE = 0.002  # fraction of pages whose rank change is reported per step


def sampled(page: F.Column, rate: float = SAMPLE_RATE, seed: str = "") -> F.Column:
    """Deterministic per-page Bernoulli draw with probability ``rate``.

    The first 32 bits of ``md5(seed || page)`` are uniform, so each page is chosen
    independently of its rank, the same way on every run and every retry.
    """
    bits = F.conv(F.substring(F.md5(F.concat(F.lit(seed), page)), 1, 8), 16, 10).cast("bigint")
    return bits < F.lit(int(rate * (1 << 32)))


def sample_rank_deltas(before: DataFrame, after: DataFrame, rate: float = SAMPLE_RATE, seed: str = "") -> DataFrame:
    """``(page, rank, delta)`` for a random ``rate`` of pages: new rank and its signed change."""
    chosen = after.where(sampled(F.col("page"), rate, seed)).select("page", "rank")
    joined = chosen.join(before.select("page", F.col("rank").alias("_old")), "page")
    return joined.select("page", "rank", (F.col("rank") - F.col("_old")).alias("delta"))


def top_k_pages(ranked: DataFrame, k: int = 100) -> DataFrame:
    """``(page, rank)``: the ``k`` highest ranks, descending, ties by page (binary order).

    Planned as a bounded per-partition top-k and one merge of ``k`` rows per partition.
    """
    return ranked.select("page", "rank").orderBy(F.col("rank").desc(), F.col("page").asc()).limit(k)


def inbound_amounts(adjacency: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(src, dst, amount)``: what every link adds to the next rank of its target.

    ``ranks`` holds ``(page, out_degree, rank)`` before that step.
    """
    amount = F.lit(damping) * F.col("rank") / F.col("out_degree")
    sending = ranks.where("out_degree > 0").select("page", amount.alias("amount"))
    return adjacency.select("page", "links").join(sending, "page").select(F.col("page").alias("src"), F.explode("links").alias("dst"), "amount")


def explained_ranks(ranks: DataFrame, amounts: DataFrame) -> DataFrame:
    """``(page, rank, n_inlinks, link_rank, top_source, top_amount)``: where each page's rank came from.

    ``top_source`` sent the largest amount; of sources within ``SAME_AMOUNT`` of it, the first
    by name.  The totals are written out before the links are compared with them, so the
    join can be split at a page with very many in-links.
    """
    totals = cut_lineage(
        amounts.groupBy("dst").agg(
            F.count(F.lit(1)).alias("n_inlinks"), F.sum("amount").alias("link_rank"), F.max("amount").alias("top_amount")
        ),
        "totals",
    )
    largest = amounts.join(totals.select("dst", "top_amount"), "dst").where(F.col("amount") >= F.col("top_amount") * (1 - SAME_AMOUNT))
    first = largest.groupBy("dst").agg(F.min("src").alias("top_source"))
    joined = ranks.join(totals.join(first, "dst").withColumnRenamed("dst", "page"), "page", "left")
    return joined.select(
        "page",
        "rank",
        F.coalesce("n_inlinks", F.lit(0)).cast("bigint").alias("n_inlinks"),
        F.coalesce("link_rank", F.lit(0.0)).alias("link_rank"),
        "top_source",
        F.coalesce("top_amount", F.lit(0.0)).alias("top_amount"),
    )

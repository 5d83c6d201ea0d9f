"""Graph cleaning: node set, link occurrences, clean edges and adjacency lists.

The graph is simple and closed: no self-links, no repeated edges and no edge to a
name outside the node set.  Cleaning happens before out-degrees are taken, so it can
leave a page dangling.

Shuffle plan at scale:

* Occurrences are first collapsed to distinct ``(src, dst)`` pairs with a count.
  The aggregation combines map-side, so a page linked a million times from one
  source moves as one row per map task.
* Only then are pairs matched against the node set on ``dst``.  In-degree is
  heavily skewed, so callers pass the node set as a written table: both sides of the
  join are then plain shuffles, and adaptive execution splits the hot partitions.
* Adjacency lists are grouped by ``src``; the node table is grouped by ``page``
  with the same partition count, so their join needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.hrefs import href_target


def _no_links() -> F.Column:
    return F.array().cast("array<string>")


# Reasons a node is left without out-links, in the order they are checked.
UNLINKED_REASONS = ("malformed", "no_targets", "all_dropped")


def dump_nodes(records: DataFrame) -> DataFrame:
    """``(page, n_records)``: the distinct record names and how many records carry each."""
    return records.groupBy("page").agg(F.count(F.lit(1)).alias("n_records"))


def distinct_pages(records: DataFrame) -> DataFrame:
    """``(page)``: the node set, every accepted record name once, parseable or not."""
    return records.select("page").distinct()


def count_pages(nodes: DataFrame) -> DataFrame:
    """One row ``(num_pages)``: the exact node count N."""
    return nodes.agg(F.count(F.lit(1)).cast("bigint").alias("num_pages"))


def occurrence_counts(occurrences: DataFrame) -> DataFrame:
    """``(src, dst, n)``: raw link occurrences counted per distinct pair, before cleaning."""
    return occurrences.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def flag_targets(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``is_node`` to every ``(src, dst, ...)`` pair: whether ``dst`` is a node."""
    names = nodes.select(F.col("page").alias("_node"))
    joined = pairs.join(names, pairs["dst"] == names["_node"], "left")
    return joined.withColumn("is_node", F.col("_node").isNotNull()).drop("_node")


def drop_self_links(links: DataFrame) -> DataFrame:
    """Links ``(src, dst, ...)`` without those from a page to itself."""
    return links.where(F.col("src") != F.col("dst"))


def dedup_links(links: DataFrame) -> DataFrame:
    """``(src, dst)``: each link once, also across records that share a name.

    The aggregation combines map-side, so repeats collapse before the shuffle.
    """
    return links.select("src", "dst").distinct()


def drop_missing_targets(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links whose ``dst`` is a node.

    ``nodes`` holds each page once, so an inner join keeps every link at most once.
    It is an inner join rather than a semi-join on purpose: Spark may push a
    semi-join below an aggregate, which would make the skewed join on ``dst`` see
    every raw occurrence instead of each distinct pair.
    """
    names = nodes.select(F.col("page").alias("dst"))
    return links.join(names, "dst", "inner").select(*links.columns)


def clean_edges(occurrences: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst)``: distinct links that are not self-links and point to a node.

    Duplicates go first, so the skewed join on ``dst`` sees each pair once.
    """
    return drop_missing_targets(dedup_links(drop_self_links(occurrences)), nodes)


def build_adjacency(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, links)``: one row per node, links sorted ascending (binary), empty if none."""
    grouped = edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("links"))
    joined = nodes.select("page").join(grouped, F.col("page") == F.col("src"), "left")
    return joined.select("page", F.coalesce(F.col("links"), _no_links()).alias("links"))


def adjacency_with_missing(nodes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``(page, links, in_dump)`` where every target outside the dump is a dangling node.

    Edges are the distinct non-self occurrences; the node set is the record names plus
    every target of such an edge.
    """
    edges = dedup_links(drop_self_links(occurrences))
    dump = nodes.select("page", F.lit(True).alias("in_dump"))
    targets = edges.select(F.col("dst").alias("page"), F.lit(False).alias("in_dump"))
    all_nodes = dump.unionByName(targets).groupBy("page").agg(F.max("in_dump").alias("in_dump"))
    adjacency = build_adjacency(all_nodes, edges)
    return adjacency.join(all_nodes, "page")


def missing_link_targets(counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(dst, n_links, n_sources)`` for every link target that is not a node.

    Matching is exact: a target equal to a node only up to case or encoding is missing.
    Links are summed per target first, so a popular target is one row in the join.
    """
    targets = counts.groupBy("dst").agg(
        F.sum("n").cast("bigint").alias("n_links"), F.count(F.lit(1)).cast("bigint").alias("n_sources")
    )
    return targets.join(nodes.select(F.col("page").alias("dst")), "dst", "left_anti")


def page_link_stats(parsed: DataFrame, counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node: record counts, well-formedness and what became of its links.

    Columns: ``page, n_records, n_malformed, n_links, n_self_links, n_missing_targets,
    n_edges, n_in_edges``.  Every link's source is a record name, so summing these
    columns over all nodes accounts for every occurrence.
    """
    records = parsed.groupBy("page").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~F.col("well_formed")).alias("n_malformed"),
    )
    flagged = flag_targets(counts, nodes)
    is_edge = F.col("is_node") & (F.col("src") != F.col("dst"))
    outgoing = flagged.groupBy("src").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("n_self_links"),
        F.sum(F.when(~F.col("is_node"), F.col("n")).otherwise(0)).alias("n_missing_targets"),
        F.count_if(is_edge).alias("n_edges"),
    )
    # Counted before the join with the nodes, so a popular target is combined map-side.
    incoming = drop_self_links(counts).groupBy("dst").agg(F.count(F.lit(1)).alias("n_in_edges"))
    stats = records.join(outgoing, records["page"] == outgoing["src"], "left").join(
        incoming, records["page"] == incoming["dst"], "left"
    )
    zero = F.lit(0).cast("bigint")
    return stats.select(
        "page",
        F.col("n_records").cast("bigint").alias("n_records"),
        F.col("n_malformed").cast("bigint").alias("n_malformed"),
        *[
            F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
            for c in ("n_links", "n_self_links", "n_missing_targets", "n_edges", "n_in_edges")
        ],
    )


def unlinked_pages(stats: DataFrame) -> DataFrame:
    """``(page, reason)`` for every node left without an out-link, from :func:`page_link_stats`.

    ``malformed``: no record of the name is well-formed; ``no_targets``: some record
    parses but no body href resolves to a page name; ``all_dropped``: every target is
    the page itself or outside the node set.
    """
    reason = (
        F.when(F.col("n_malformed") == F.col("n_records"), F.lit("malformed"))
        .when(F.col("n_links") == 0, F.lit("no_targets"))
        .otherwise(F.lit("all_dropped"))
    )
    return stats.where(F.col("n_edges") == 0).select("page", reason.alias("reason"))


def cleaning_totals(stats: DataFrame) -> DataFrame:
    """One row of graph-level counts summed from :func:`page_link_stats`."""
    return stats.agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_malformed").alias("n_malformed"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum("n_links").alias("n_links"),
        F.sum("n_self_links").alias("n_self_links"),
        F.sum("n_missing_targets").alias("n_missing_targets"),
        F.sum("n_edges").alias("n_edges"),
        F.count_if(F.col("n_edges") == 0).alias("n_dangling"),
        F.count_if(F.col("n_in_edges") == 0).alias("n_no_inlinks"),
    )


def plain_form(text: F.Column) -> F.Column:
    """A page name or link target with '_' read as a space, and no spaces at its ends."""
    return F.trim(F.replace(text, F.lit("_"), F.lit(" ")))


def recoverable_targets(targets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(target, dst)``: link targets that are no node, but mean exactly one.

    A link to a page file reaches us in URL form, so a node is compared by the target that
    a link to its own file would have.  Names that several nodes share mean none of them.
    """
    linked = plain_form(href_target(F.concat(F.lit("./"), F.col("page"), F.lit(".html"))))
    names = nodes.select(linked.alias("name"), "page").where("name != ''")
    single = names.groupBy("name").agg(F.min("page").alias("dst"), F.count(F.lit(1)).alias("_pages")).where("_pages = 1")
    lost = targets.select(F.col("dst").alias("target")).distinct().join(nodes.select(F.col("page").alias("target")), "target", "left_anti")
    return lost.withColumn("name", plain_form(F.col("target"))).join(single, "name").select("target", "dst")


def recovered_links(counts: DataFrame, meant: DataFrame, edges: DataFrame) -> DataFrame:
    """``(src, dst, targets, n_links)``: edges that the graph regains from ``recoverable_targets``.

    ``counts`` are the occurrences ``(src, dst, n)`` by written target.  Edges that the graph
    already has, and links of a page to itself, are left out.
    """
    links = counts.withColumnRenamed("dst", "target").join(meant, "target").where(F.col("src") != F.col("dst"))
    found = links.groupBy("src", "dst").agg(
        F.sort_array(F.collect_set("target")).alias("targets"), F.sum("n").cast("bigint").alias("n_links")
    )
    return found.join(edges.select("src", "dst"), ["src", "dst"], "left_anti")


def salvaged_links(counts: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst, n_links)``: edges that links ``(src, dst, n)`` read from malformed pages would add.

    Links of a page to itself, to no node, or along one of the ``edges`` are left out.
    """
    links = drop_missing_targets(drop_self_links(counts), nodes)
    return links.join(edges.select("src", "dst"), ["src", "dst"], "left_anti").select("src", "dst", F.col("n").alias("n_links"))

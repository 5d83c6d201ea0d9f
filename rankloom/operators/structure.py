"""The shape of a directed graph: its strongly connected components and how they hang together.

Everything is built from one step, :func:`spread`: nodes pass a label on along the edges, and
each keeps the smallest it has received.  Only nodes whose label has just changed send it on,
what a node receives is combined before it is shuffled, and labels are written to the
checkpoint folder after every round, so a round costs one job and a lost executor one round.

Components are found in colours.  Nodes that nothing enters or leaves are components of their
own and are cut off first.  Then every node takes the smallest number among all nodes that
reach it.  The nodes that can reach the one with that number, inside the same colour, form its
component; the others go on to the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.session import cut_lineage, discard


def spread(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest of the ``labels`` of all nodes that reach each node, its own included.

    ``labels`` are whole numbers, null where a node has none.  ``edges`` are ``(src, dst)``.
    """
    state = cut_lineage(labels.select("node", "label", F.col("label").isNotNull().alias("is_new")), "labels")
    while not state.where("is_new").isEmpty():
        sending = state.where("is_new").select(F.col("node").alias("src"), "label")
        received = edges.join(sending, "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("received"))
        is_less = F.col("received").isNotNull() & (F.col("label").isNull() | (F.col("received") < F.col("label")))
        after = state.join(received, "node", "left").select("node", F.least("label", "received").alias("label"), is_less.alias("is_new"))
        before, state = state, cut_lineage(after, "labels")
        discard(before)
    return state.select("node", "label")


def reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def strong_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: nodes share a component if each reaches the other along the edges.

    ``nodes`` are whole numbers (``node``), and a component is named by one of its nodes.
    """
    found = []
    left, edges = nodes.select("node"), cut_lineage(edges.select("src", "dst"), "edges")
    while True:
        edges = _on_both_sides(edges)
        inner = cut_lineage(edges.select(F.col("src").alias("node")).distinct(), "inner")
        found.append(cut_lineage(left.join(inner, "node", "left_anti").select("node", F.col("node").alias("component")), "alone"))
        left = inner
        if left.isEmpty():
            break
        colours = cut_lineage(spread(left.select("node", F.col("node").alias("label")), edges), "colours")
        of_src, of_dst = colours.toDF("src", "colour"), colours.toDF("dst", "other")
        same = cut_lineage(edges.join(of_src, "src").join(of_dst, "dst").where("colour = other").select("src", "dst"), "same")
        root = F.when(F.col("node") == F.col("label"), F.lit(0))
        reaching = spread(colours.select("node", root.alias("label")), reversed_edges(same)).where("label = 0")
        settled = cut_lineage(colours.join(reaching.select("node"), "node").select("node", F.col("label").alias("component")), "settled")
        found.append(settled)
        left = cut_lineage(left.join(settled, "node", "left_anti"), "left")
        edges = _between(same, left)
        discard(colours, same)
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _on_both_sides(edges: DataFrame) -> DataFrame:
    """The edges between nodes that have some on both sides, as all nodes on a cycle do."""
    size, before = edges.count(), None
    while size != before:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        kept = cut_lineage(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "edges")
        discard(edges)
        edges, size, before = kept, kept.count(), size
    return edges


def _between(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The edges that start and end in ``nodes``."""
    kept = edges.join(nodes.toDF("src"), "src", "left_semi").join(nodes.toDF("dst"), "dst", "left_semi")
    return cut_lineage(kept.select("src", "dst"), "edges")


def link_structure(adjacency: DataFrame) -> DataFrame:
    """``(page, component, component_size, region)``: where each page of ``(page, links)`` stands in the graph.

    ``component`` is the first page, in binary order, of those that reach the page and are
    reached from it.  The largest component is the core (of equally large ones, the first by
    name).  ``region`` is ``core``; ``in`` for other pages that reach it; ``out`` for those it
    reaches; ``tendril`` for the rest that is joined to it when directions are ignored; and
    ``apart`` for all others.  Links to unknown pages are ignored.
    """
    named = cut_lineage(adjacency.select(F.monotonically_increasing_id().alias("node"), "page", "links"), "named")
    nodes = named.select("node", "page")
    links = named.select(F.col("node").alias("src"), F.explode("links").alias("page"))
    edges = cut_lineage(links.join(nodes, "page").select("src", F.col("node").alias("dst")).where("src != dst").distinct(), "edges")

    members = cut_lineage(strong_components(nodes, edges).join(nodes, "node"), "members")
    components = members.groupBy("component").agg(F.min("page").alias("name"), F.count(F.lit(1)).alias("size"))
    components = cut_lineage(components, "components")
    largest = components.orderBy(F.desc("size"), "name").first()
    core = None if largest is None else largest["component"]
    start = members.select("node", F.when(F.col("component") == core, F.lit(0)).alias("label"))
    both = edges.union(reversed_edges(edges))
    reached = {
        region: spread(start, along).select("node", F.col("label").isNotNull().alias(region))
        for region, along in (("out", edges), ("in", reversed_edges(edges)), ("tendril", both))
    }
    placed = members.join(components, "component")
    for table in reached.values():
        placed = placed.join(table, "node")
    region = F.when(F.col("component") == core, "core").when(F.col("in"), "in").when(F.col("out"), "out").when(F.col("tendril"), "tendril")
    return placed.select("page", F.col("name").alias("component"), F.col("size").alias("component_size"), region.otherwise("apart").alias("region"))

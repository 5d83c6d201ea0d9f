"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.session import cut_lineage, discard


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``): the smallest node it can reach.

    Each round ties the larger neighbours of every node, then its smaller ones, to the
    smallest node next to it.  Components turn into stars around their smallest node in
    about log(n) rounds.  The least neighbours are written out before they are joined, so
    adaptive execution can split a node with very many links.
    """
    edges = cut_lineage(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct(),
        "links",
    )
    while not _only_stars(edges):
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "near")
        halfway = _tied(both, F.col("near") > F.col("node"))
        discard(edges)
        edges = _tied(halfway.toDF("node", "near"), F.lit(True))
        discard(halfway)
    members = edges.toDF("node", "component")
    return members.union(members.select("component", "component").distinct())


def _tied(near: DataFrame, which: F.Column) -> DataFrame:
    """Links ``(high, low)`` from each node's neighbours, and itself, to the least of them all."""
    least = cut_lineage(near.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "least")
    tied = near.where(which).join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    links = cut_lineage(tied.union(own).where("high != low").distinct(), "links")
    discard(least)
    return links


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either the least of its component or linked with that one alone."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("low", F.lit(0), F.lit(1)))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not links.agg(F.bool_or(F.col("up") + F.col("down") > 1)).first()[0]

"""Following the links between dump pages in a crawler's anchor log stream.

A row supports the edge ``(src, target)`` when both its source and href are known, the
target is resolved from the href to another page, and that page is a node of the dump (the
source need not be one).  Each such row is a sighting of its edge.

Redelivered anchors repeat their ``anchor_id``; Structured Streaming's ``dropDuplicates``
keeps each id once (state keyed by id, evenly spread).  Late rows are taken like any other:
there is no watermark, because an anchor may arrive days behind its neighbours and still
counts.  Spark's file sink appends the sightings to one Parquet table.  How often, and in
which periods, an edge was seen follows from that table after every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankloom.functions.hrefs import resolved_targets
from rankloom.operators.graph import drop_missing_targets
from rankloom.streaming.dump_graph import append_to_table, finished_rows

SIGHTING_SCHEMA = "src STRING, dst STRING, seen_at TIMESTAMP"
# Sightings of an edge further apart than this belong to different periods.
PERIOD_GAP_DAYS = 7
DAY_MICROS = 86_400_000_000


def anchor_links(anchors: DataFrame, *carry: Column) -> DataFrame:
    """``(anchor_id, src, dst, *carry)`` for anchors whose href names another page, repeats kept."""
    usable = anchors.where(F.col("src").isNotNull() & F.col("href").isNotNull())
    target = F.explode(resolved_targets(F.array(F.col("href"))))
    resolved = usable.select("anchor_id", "src", target.alias("dst"), *carry)
    return resolved.where(F.col("dst") != F.col("src"))


def supported_counts(anchors: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(src, dst, n)``: anchors per pair, for pairs whose target is a node.

    Counting comes first, so the join on the (skewed) target sees each pair once.
    """
    counts = anchors.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return drop_missing_targets(counts, nodes)


def sightings(anchors: DataFrame) -> DataFrame:
    """``(anchor_id, src, dst, seen_at)`` for every row; ``dst`` is null where it names no other page."""
    target = F.get(resolved_targets(F.array(F.coalesce("href", F.lit("")))), F.lit(0))
    found = anchors.select("anchor_id", "src", target.alias("dst"), "seen_at")
    return found.withColumn("dst", F.when(F.col("dst") != F.col("src"), F.col("dst")))


def start_anchor_edge_stream(
    anchors: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start collecting the sightings of a streaming anchor log in ``table_dir``.

    ``checkpoint_dir`` keeps offsets and the set of anchor ids seen so far.
    """
    distinct = sightings(anchors).dropDuplicates(["anchor_id"]).drop("anchor_id")
    return append_to_table(distinct, table_dir, checkpoint_dir, trigger, query_name)


def current_edge_counts(spark: SparkSession, table_dir: str, nodes: DataFrame) -> DataFrame:
    """``(src, dst, n_anchors)``: how many anchors support each edge to one of ``nodes`` (``page``) so far."""
    seen = finished_rows(spark, table_dir, SIGHTING_SCHEMA).where("dst is not null")
    return supported_counts(seen, nodes).select("src", "dst", F.col("n").cast("bigint").alias("n_anchors"))


def link_periods(seen: DataFrame, nodes: DataFrame, gap_days: int = PERIOD_GAP_DAYS) -> DataFrame:
    """``(src, dst, first_seen, last_seen, n_anchors, is_open)``: the periods in which each edge was seen.

    ``seen`` holds one sighting per row (``src``, ``dst``, ``seen_at``); those with a null
    ``dst`` only tell how far the log reaches.  Sightings at most ``gap_days`` apart share a
    period, whatever order they came in.  A period is open if it ends at most ``gap_days``
    before the last row of the log.  Targets outside ``nodes`` (``page``) are left out.
    """
    latest = seen.agg(F.max(F.unix_micros("seen_at"))).first()[0] or 0
    periods = (
        seen.where("dst is not null")
        .groupBy("src", "dst", F.session_window("seen_at", f"{gap_days} days"))
        .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count(F.lit(1)).alias("n_anchors"))
    )
    is_open = F.unix_micros("last_seen") >= F.lit(latest - gap_days * DAY_MICROS)
    return drop_missing_targets(periods.drop("session_window"), nodes).withColumn("is_open", is_open)


def current_link_periods(spark: SparkSession, table_dir: str, nodes: DataFrame) -> DataFrame:
    """:func:`link_periods` of all finished batches."""
    return link_periods(finished_rows(spark, table_dir, SIGHTING_SCHEMA), nodes)

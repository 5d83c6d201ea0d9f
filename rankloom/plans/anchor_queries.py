"""Jobs over a crawler's anchor log, the ``href_log`` table of a warehouse folder
(``anchor_id``, ``src``, ``href``, ``anchor_text``, ``seen_at``).

A redelivered anchor repeats its row exactly, so every job counts each
``anchor_id`` once.  Decoding and matching run as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.operators.extract import decode_anchor_hrefs, resolve_anchor_targets
from rankloom.operators.graph import distinct_pages, drop_missing_targets
from rankloom.operators.records import split_page_records
from rankloom.session import cut_lineage
from rankloom.sources.text import read_table
from rankloom.streaming.anchor_edges import anchor_links, supported_counts

ANCHOR_TABLE = "href_log"
# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
ZERO_WIDTH_SPACE = "\u200b"


def decode_hrefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(anchor_id, src, href, decoded)``: every logged href decoded once."""
    return decode_anchor_hrefs(read_table(spark, tables_dir, ANCHOR_TABLE))


def resolve_href_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(anchor_id, src, dst)``: every logged anchor whose href names a page."""
    return resolve_anchor_targets(read_table(spark, tables_dir, ANCHOR_TABLE))


def href_log_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, n_anchors)``: distinct anchors supporting each edge between dump pages.

    The batch form of the streaming edge table over the whole log: rows without a
    source or href are ignored, the target must be another page and a node of the
    dump, and a redelivered anchor counts once.
    """
    anchors = anchor_links(read_table(spark, tables_dir, ANCHOR_TABLE)).dropDuplicates(["anchor_id"])
    nodes = distinct_pages(split_page_records(read_table(spark, tables_dir, "page_dump")))
    counts = supported_counts(anchors, cut_lineage(nodes, "nodes"))
    return counts.select("src", "dst", F.col("n").cast("bigint").alias("n_anchors"))


def anchor_text_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, labels)``: the different texts that the anchors of each edge show.

    The edges are those of :func:`href_log_edges`.  A label has no zero-width spaces and no
    white space at its ends; a text of which nothing remains gives none.
    """
    anchors = read_table(spark, tables_dir, ANCHOR_TABLE)
    shown = F.btrim(F.replace("anchor_text", F.lit(ZERO_WIDTH_SPACE), F.lit("")), F.lit(WHITE_SPACE))
    links = anchor_links(anchors, shown.alias("label"))
    labels = F.sort_array(F.collect_set(F.when(F.col("label") != "", F.col("label"))))
    nodes = distinct_pages(split_page_records(read_table(spark, tables_dir, "page_dump")))
    return drop_missing_targets(links.groupBy("src", "dst").agg(labels.alias("labels")), cut_lineage(nodes, "nodes"))

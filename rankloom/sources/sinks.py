"""Text outputs in the formats the ranking jobs exchange.

* Adjacency: one line per page, ``page~~link~~link``; a dangling page is its bare name.
* Ranked graph: ``page~~link~~…~~rank``; a dangling page is ``page~~rank``.
* Top report: one file, best rank first, each line ``page``, three spaces, ``rank``.

Ranks print as Java's ``Double.toString`` does.  Writes go through Spark's output
committer (all-or-nothing per folder) and overwrite the target, so a job re-run
after a failure leaves the same files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.numbers import format_rank
from rankloom.sources.snapshots import SEPARATOR

REPORT_SEPARATOR = "   "  # between page and rank in the top report


def adjacency_lines(adjacency: DataFrame) -> DataFrame:
    return adjacency.select(F.concat_ws(SEPARATOR, "page", "links").alias("value"))


def ranked_lines(ranked: DataFrame) -> DataFrame:
    return ranked.select(F.concat_ws(SEPARATOR, "page", "links", format_rank(F.col("rank"))).alias("value"))


def report_lines(top: DataFrame) -> DataFrame:
    return top.select(F.concat_ws(REPORT_SEPARATOR, "page", format_rank(F.col("rank"))).alias("value"))


def write_adjacency(adjacency: DataFrame, path: str, compression: str | None = None) -> None:
    """Save ``(page, links)`` as adjacency text under ``path``."""
    _write_text(adjacency_lines(adjacency), path, compression)


def write_ranked(ranked: DataFrame, path: str, compression: str | None = None) -> None:
    """Save ``(page, links, rank)`` as ranked-graph text under ``path``."""
    _write_text(ranked_lines(ranked), path, compression)


def write_top_report(top: DataFrame, path: str) -> None:
    """Save a top-k table ``(page, rank)`` as one text file, best rank first.

    The table holds at most ``k`` rows, so it is gathered into one sorted partition.
    """
    ordered = top.repartition(1).sortWithinPartitions(F.col("rank").desc(), F.col("page").asc())
    _write_text(report_lines(ordered), path, None)


def _write_text(lines: DataFrame, path: str, compression: str | None) -> None:
    writer = lines.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)

"""Reading saved adjacency and rank files, with validation.

A saved adjacency line is ``page~~link~~link``; a rank line appends ``~~rank``.  A
page without links is its bare name (adjacency) or ``page~~rank``.  Reading rules:

* Empty lines are skipped, and identical lines count once.
* A line is split at every ``~~``.  The first field is the page; for rank lines the
  last field is the rank, which must be a finite decimal number.  The fields between
  are the links, in written order, with empty fields ignored.
* A line with an empty page is invalid; a rank line also needs at least two fields
  and a valid rank.
* A page written on two different valid lines is ambiguous, so all its lines are
  invalid.

Invalid lines are quarantined with the first reason that applies: ``empty``,
``repeat``, then for rank lines ``too_few_fields``, then ``empty_page``,
``bad_rank`` and ``conflict``.

Plan: lines are first collapsed to distinct values (map-side combine, so a line
repeated millions of times moves once per task); the duplicate-page check groups
those values by page.  The quarantine list joins the raw lines back to the distinct
values, which adaptive execution splits if one value is very hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.numbers import parse_rank
from rankloom.sources.text import read_lines

SEPARATOR = "~~"

GRAPH_REASONS = ("empty", "repeat", "empty_page", "conflict")
RANK_REASONS = ("empty", "repeat", "too_few_fields", "empty_page", "bad_rank", "conflict")


def _fields(value: Column) -> Column:
    return F.split(value, SEPARATOR, -1)


def _nonempty(field: Column) -> Column:
    return field != ""


def _parsed_columns(value: Column, with_rank: bool) -> list[Column]:
    fields = _fields(value)
    page = F.get(fields, 0)
    if with_rank:
        middle = F.slice(fields, 2, F.greatest(F.size(fields) - 2, F.lit(0)))
        rank = parse_rank(F.element_at(fields, -1))
        problem = (
            F.when(F.size(fields) < 2, F.lit("too_few_fields"))
            .when(page == "", F.lit("empty_page"))
            .when(rank.isNull(), F.lit("bad_rank"))
        )
        return [
            page.alias("page"),
            F.filter(middle, _nonempty).alias("links"),
            rank.alias("rank"),
            problem.alias("problem"),
        ]
    middle = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    problem = F.when(page == "", F.lit("empty_page"))
    return [page.alias("page"), F.filter(middle, _nonempty).alias("links"), problem.alias("problem")]


def snapshot_entries(lines: DataFrame, with_rank: bool) -> DataFrame:
    """Distinct non-empty values, parsed: ``(value, first_id, page, links[, rank], problem)``.

    ``problem`` is null exactly for the entries whose page is valid.
    """
    distinct = lines.where(F.col("value") != "").groupBy("value").agg(F.min("line_id").alias("first_id"))
    parsed = distinct.select("value", "first_id", *_parsed_columns(F.col("value"), with_rank))
    # Lines that are invalid by themselves can share one page field, so they are not joined.
    valid = parsed.where(F.col("problem").isNull())
    per_page = valid.groupBy("page").agg(F.count(F.lit(1)).alias("_lines"))
    resolved = valid.join(per_page, "page").withColumn("problem", F.when(F.col("_lines") > 1, F.lit("conflict")))
    return resolved.select(parsed.columns).union(parsed.where(F.col("problem").isNotNull()))


def valid_pages(lines: DataFrame, with_rank: bool) -> DataFrame:
    """The usable pages of a snapshot: ``(page, links)`` or ``(page, links, rank)``."""
    cols = ["page", "links", "rank"] if with_rank else ["page", "links"]
    return snapshot_entries(lines, with_rank).where(F.col("problem").isNull()).select(*cols)


def invalid_lines(lines: DataFrame, with_rank: bool) -> DataFrame:
    """``(line_id, shard, reason)`` for every line that contributes nothing of its own."""
    entries = snapshot_entries(lines, with_rank).select("value", "first_id", "problem")
    joined = lines.select("line_id", "shard", "value").join(entries, "value", "left")
    reason = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(F.col("line_id") != F.col("first_id"), F.lit("repeat"))
        .otherwise(F.col("problem"))
    )
    return joined.select("line_id", "shard", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(page, links)`` of the valid lines of a saved adjacency folder (plain or compressed)."""
    return valid_pages(read_lines(spark, path), with_rank=False)


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    """``(page, links, rank)`` of the valid lines of a saved ranked-graph folder."""
    return valid_pages(read_lines(spark, path), with_rank=True)

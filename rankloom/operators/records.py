"""Dump lines to page records.

Each dump line is ``name:html``.  A line becomes a record when it is non-empty and
has a ':'; the name is the text before the first ':' and the HTML is the rest (it
may be empty or hold more colons).  A record is kept only when its name is
non-empty and contains no '~' (talk and user pages).  Names are kept exactly as
written: no trimming, case folding or decoding.

All of this is a narrow projection and filter on the scan, so it fuses with the
read in one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a dump line does not become a record, in the order they are checked.
REJECT_REASONS = ("empty", "no_delimiter", "empty_name", "tilde_name")


def _name(value: Column) -> Column:
    return F.split(value, ":", 2).getItem(0)


def _html(value: Column) -> Column:
    return F.split(value, ":", 2).getItem(1)


def reject_reason(value: Column) -> Column:
    """First rule a dump line breaks, or null when the line is a page record."""
    name = _name(value)
    return (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~value.contains(":"), F.lit("no_delimiter"))
        .when(name == "", F.lit("empty_name"))
        .when(name.contains("~"), F.lit("tilde_name"))
    )


def split_lines(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``(*keep, page, html)`` for every non-empty line with a ':', split at the first one."""
    value = F.col(value_col)
    kept = [c for c in keep if c in lines.columns]
    has_delimiter = value.isNotNull() & (value != "") & value.contains(":")
    return lines.where(has_delimiter).select(*kept, _name(value).alias("page"), _html(value).alias("html"))


def filter_page_names(pages: DataFrame) -> DataFrame:
    """Records whose name is non-empty and has no '~' (talk and user pages are skipped)."""
    return pages.where((F.col("page") != "") & ~F.col("page").contains("~"))


def split_page_records(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Page records ``(*keep, page, html)`` of the acceptable lines of ``lines``.

    Repeated names and repeated lines each give their own record.
    """
    return filter_page_names(split_lines(lines, value_col, keep))


def rejected_lines(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id", "shard")) -> DataFrame:
    """The complement of :func:`split_page_records`: ``(*keep, reason)`` per rejected line."""
    kept = [c for c in keep if c in lines.columns]
    reason = reject_reason(F.col(value_col))
    return lines.select(*kept, reason.alias("reason")).where(F.col("reason").isNotNull())

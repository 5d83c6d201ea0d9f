"""Link extraction: parse page records, flatten their hrefs and resolve targets.

Only the ``html`` column crosses into Python (Arrow batches); the page name and
line id stay in the JVM, and the parsed result carries no HTML, so everything
downstream moves kilobytes of links instead of megabytes of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.body_links import body_links
from rankloom.functions.hrefs import decode_href, resolved_targets


def extract_body_links(records: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Parse every record: ``(*keep, page, well_formed, hrefs)``.

    ``hrefs`` is empty, never null, for a malformed page or a page without a body
    division.
    """
    kept = [c for c in keep if c in records.columns]
    parsed = records.select(*kept, "page", body_links(F.col("html")).alias("parsed"))
    return parsed.select(*kept, "page", F.col("parsed.well_formed").alias("well_formed"), F.col("parsed.hrefs").alias("hrefs"))


def link_occurrences(parsed: DataFrame) -> DataFrame:
    """One row ``(src, dst)`` per body href with a usable target, repeats kept.

    ``src`` is the record's name as written; ``dst`` is the decoded file name.
    """
    return parsed.select(F.col("page").alias("src"), F.explode(resolved_targets(F.col("hrefs"))).alias("dst"))


def dedup_anchors(log: DataFrame) -> DataFrame:
    """Anchor-log rows with an href, each logged anchor once (redeliveries are exact copies)."""
    return log.where(F.col("href").isNotNull()).dropDuplicates(["anchor_id"])


def decode_anchor_hrefs(log: DataFrame) -> DataFrame:
    """``(anchor_id, src, href, decoded)`` for every distinct anchor with an href."""
    anchors = dedup_anchors(log)
    return anchors.select("anchor_id", "src", "href", decode_href(F.col("href")).alias("decoded"))


def resolve_anchor_targets(log: DataFrame) -> DataFrame:
    """``(anchor_id, src, dst)`` for every distinct anchor whose href names a page."""
    anchors = dedup_anchors(log)
    target = F.explode(resolved_targets(F.array(F.col("href"))))
    return anchors.select("anchor_id", "src", target.alias("dst"))

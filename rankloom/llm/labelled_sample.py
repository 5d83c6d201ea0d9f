"""Draw the bounded sample of labelled rows that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels beyond this many are too rare to learn.
MOST_LABELS = 200


def sample_by_label(rows: DataFrame, label: str, key: str, per_label: int) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, and the share of each label's rows that it is.

    A row is drawn by the hash of its ``key``, so runs agree and every part of the table
    is represented.  Rows with a null label are never drawn.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    counted = sizes.orderBy(F.desc("n"), label).limit(MOST_LABELS).collect()
    shares = {r[label]: min(1.0, per_label / r["n"]) for r in counted}
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    share = F.lit(0.0)
    for value, part in shares.items():
        share = F.when(F.col(label) == F.lit(value), part).otherwise(share)
    return rows.where(F.col(label).isNotNull() & (drawn < share)), shares

"""Find documents with identical text, whatever the size of a group of copies.

A text's SHA-256 digest stands for it.  Digests are split by how often they occur:

* **Frequent digests.**  Spark's ``freqItems`` (the Misra-Gries counters) names every
  digest that holds more than ``support`` of all rows, and at most ``1 / support`` in
  all.  One exact, map-side combined count over just these finds the row that stays and
  the true size of each group.  That table has a fixed bound, so it is broadcast, and
  the copies are settled where they are read: a group of any size never meets in a task.
* **All others** are shuffled by digest, where a group holds at most ``support`` of the rows.

Everything is a DataFrame expression; only digests and the requested columns move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A digest with more than this share of all rows is settled map-side.
FREQUENT_SHARE = 1 / 1000


def text_digest(text: str) -> Column:
    """The SHA-256 digest of a text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def exact_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(key, *carry, keep_id, group_size, kept, text_sha256)``: one row per document.

    Texts are equal when they are identical without any change; a null text counts as
    empty.  Of equal texts the row with the largest ``key`` stays (a null key is the
    smallest), and exactly one row of every group is ``kept``, also if a row is
    repeated.  An empty table gives an empty result.  Columns not named in ``carry`` are
    not read; ``carry`` may hold any of them, whatever they are called.
    """
    rows = documents.select(
        F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]).alias("row"),
        text_digest(text).alias("digest"),
    )
    frequent = (
        rows.select("digest")
        .freqItems(["digest"], FREQUENT_SHARE)
        .select(F.explode("digest_freqItems").alias("digest"))
    )
    winners = (
        rows.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("row.key").alias("winner"), F.count(F.lit(1)).alias("copies"))
    )
    marked = rows.join(F.broadcast(winners), "digest", "left")
    settled = F.col("copies").isNotNull() & ~F.col("row.key").eqNullSafe(F.col("winner"))
    losers = marked.where(settled).select(
        "row", "digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"), F.lit(False).alias("kept")
    )
    same = Window.partitionBy("digest")
    best_first = same.orderBy(F.col("row.key").desc_nulls_last())
    others = marked.where(~settled).select(
        "row",
        "digest",
        F.max("row.key").over(same).alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(same)).alias("group_size"),
        (F.row_number().over(best_first) == 1).alias("kept"),
    )
    return losers.unionByName(others).select(
        F.col("row.key").alias(key),
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(carry)],
        "keep_id",
        "group_size",
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` with one row of every group of identical texts, columns unchanged.

    The rows that stay are those that :func:`exact_duplicates` keeps.
    """
    numbered = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])
    at = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    carry = tuple(c for c in numbered.columns if c != at[key])
    kept = exact_duplicates(numbered, at[text], at[key], carry).where("kept")
    return kept.select(*[F.col(c).alias(name) for name, c in at.items()])

"""A search index: the best-ranked pages for every word."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.session import cut_lineage

PAGES_PER_WORD = 10


def top_pages_by_word(words: DataFrame, ranks: DataFrame, k: int = PAGES_PER_WORD) -> DataFrame:
    """``(word, position, page, rank, n_pages)``: the ``k`` highest-ranked pages that use each word.

    ``words`` holds ``(page, words)``, also several rows for one page, and ``ranks`` one
    ``(page, rank)`` for each.  ``n_pages`` counts all pages with the word.  Ranks are compared
    to nine digits, so that rounding decides no order, and equal ones go by page name.

    Each page counts once a word.  Of a very common word, every task passes on only its own
    best ``k`` pages, so no task receives them all.
    """
    ranked = words.join(ranks.select("page", "rank"), "page")
    uses = cut_lineage(ranked.select(F.explode("words").alias("word"), "page", "rank").distinct(), "uses")
    best_first = Window.partitionBy("word").orderBy(F.round(F.log("rank") * 1e9).desc(), "page")
    top = uses.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    counts = uses.groupBy("word").agg(F.count(F.lit(1)).alias("n_pages"))
    return top.join(counts, "word").select("word", "position", "page", "rank", "n_pages")

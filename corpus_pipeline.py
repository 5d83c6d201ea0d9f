"""Clean a corpus and pack it for training, in a fixed order of stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on every row its predecessor
kept.  Its result is written as Parquet and read again as the next stage's input.  All
but the last return the columns of ``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.exact_dedup import drop_exact_duplicates
from rankloom.llm.language import UNDETERMINED, predict_languages
from rankloom.llm.near_dedup import near_duplicates
from rankloom.llm.queries import TOXIC_SCORE, language_model, packed_sequences, toxicity_model
from rankloom.llm.toxicity import score_toxicity
from rankloom.session import cut_lineage
from rankloom.sources.text import read_table

# Below this no language stands out, as in a text of symbols.
LEAST_LANGUAGE_SCORE = 0.35


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose whole text scores below the toxicity threshold."""
    plain, text = with_neutral_names(docs)
    scored = score_toxicity(plain, toxicity_model(spark, tables_dir), text)
    return scored.where(F.col("score") < TOXIC_SCORE).drop("score").toDF(*docs.columns)


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in some language that the table ``documents`` teaches; all, if it teaches none."""
    model = language_model(spark, tables_dir)
    if not model.languages:
        return docs
    plain, text = with_neutral_names(docs)
    found = predict_languages(plain, model, text)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("lang_pred", "score").toDF(*docs.columns)


def with_neutral_names(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with columns that no result's name can clash with, and what ``text`` is called there."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), f"c{docs.columns.index('text')}"


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of identical texts, the document with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest ``doc_id``."""
    plain, text = with_neutral_names(docs)
    key = f"c{docs.columns.index('doc_id')}"
    marked = plain.withColumn("digest", F.xxhash64(text))  # other texts may have the same doc_id
    dropped = near_duplicates(marked, text, key, carry=("digest",)).where(~F.col("kept")).select(key, "digest")
    return marked.join(dropped, [key, "digest"], "left_anti").select(*plain.columns).toDF(*docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", without_toxic_texts),
    ("language", in_a_known_language),
    ("exact_dedup", one_of_each_text),
    ("near_dedup", one_of_each_group),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name)
    return docs

"""Corpus jobs over the tables of a warehouse folder.

Each takes ``(spark, tables_dir)`` and returns one table over all rows and whole texts
of its input.  Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm.contamination import benchmark_overlaps
from rankloom.llm.exact_dedup import exact_duplicates
from rankloom.llm.fill_in_middle import fill_in_middle, original_text
from rankloom.llm.id_files import read_token_ids, write_token_ids
from rankloom.llm.language import LanguageModel, predict_languages, train_language_model
from rankloom.llm.licenses import license_notices
from rankloom.llm.near_dedup import near_duplicates
from rankloom.llm.packing import pack, token_pieces
from rankloom.llm.piece_codec import with_round_trip
from rankloom.llm.source_terms import source_divergence
from rankloom.llm.token_counts import token_counts
from rankloom.llm.top_products import scaled, top_products, usable
from rankloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from rankloom.session import ensure_checkpoint_dir
from rankloom.sources.text import read_table

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``: how long each document is for a model."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = token_counts(documents, tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: which identical text stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: the corpus as files of token ids, read back.

    The files stay in the session's checkpoint folder.
    """
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token_ids/{uuid.uuid4().hex}"
    write_token_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_ids(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def packed_sequences(documents: DataFrame) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: training sequences of 1024 tokens."""
    pieces = token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=SEQUENCE_TOKENS)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checked, SEQUENCE_TOKENS)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in :func:`packed_sequences`."""
    return packed_sequences(read_table(spark, tables_dir, "documents"))


def fold(folds: int, key: str = "doc_id") -> Column:
    """A document's fold, from 0, by its id alone: some folds are held out from training."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def language_model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """The language model of a folder's ``documents``, learned from all folds of four but the third."""
    documents = read_table(spark, tables_dir, "documents")
    return train_language_model(documents.where(fold(4) != 2))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``: the language of every whole text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", (fold(4) == 2).alias("held_out"), "text")
    return predict_languages(documents, language_model(spark, tables_dir)).drop("text")


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The toxicity model of a folder's ``labels``, learned from all folds of three but the second."""
    labels = read_table(spark, tables_dir, "labels").where(fold(3) != 1)
    return train_toxicity_model(read_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each whole text is toxic."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", (fold(3) == 1).alias("held_out"), "text")
    scored = score_toxicity(documents, toxicity_model(spark, tables_dir)).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each 100th embedding, the ten most similar others."""
    embeddings = read_table(spark, tables_dir, "embeddings").where(usable("embedding"))
    vectors = embeddings.select("vec_id", scaled("embedding").alias("vector"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, license, contained, first_word)``: the licenses that documents name."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_pieces, ids_crc32, restored)``: every text encoded to SentencePiece ids and decoded again.

    ``restored`` says whether the decoded text is the original one.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    return with_round_trip(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how the words of each source differ from the others'."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256)``: documents to fill in.

    The second digest is that of the text rebuilt from the output.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle(documents, seed=7).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(), 256).alias("restored_sha256"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``: benchmark passages in each document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlaps(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )

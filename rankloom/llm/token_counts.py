"""Count the tokens of whole texts as a SentencePiece model file gives them.

The model never joins characters across a space, so a text's count is the sum over its
space-separated words.  Counts are looked up in two tiers, all inside the map task:

1. a compact table of frequent words and their token counts, made once from a bounded
   sample and sent to every executor.  It only saves work: no count depends on it;
2. a cache in each worker process, filled by the sentencepiece library on a miss.

No word is ever shuffled, so the job is one scan.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import Units, WordCache, byte_set, utf8_parts

SPACE = byte_set(b" ")
# The model writes a space as this character, so a text that holds it is counted whole.
SPACE_MARK = "▁"
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 4_000
FREQUENT_WORDS = 1 << 15


class PieceCounter:
    """Counts tokens with the SentencePiece model at ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.known = WordCache()

    def whole(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.library.encode(texts, num_threads=1)]

    def words(self, words: list[bytes]) -> list[int]:
        """Counts of words that each begin with the space before them.

        The library puts a space before every text, so the word goes in without its own.
        A lone space gives nothing that way, but is one token inside a text.
        """
        counts = self.whole([w[1:].decode("utf-8") for w in words])
        return [n if w != b" " else 1 for w, n in zip(words, counts, strict=True)]

    def count(self, texts: pa.Array, frequent: pa.Array, frequent_counts: np.ndarray) -> np.ndarray:
        texts = texts.fill_null("").cast(pa.large_string())
        marked = pc.match_substring(texts, SPACE_MARK).to_numpy(zero_copy_only=False)
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        units = Units(*utf8_parts(spaced), SPACE)
        place = pc.fill_null(pc.index_in(units.distinct, value_set=frequent), -1).to_numpy()
        of_unit = frequent_counts[place].astype(np.int64)
        rare = np.flatnonzero(place < 0)
        of_unit[rare] = self.known.values(units.distinct.take(pa.array(rare)).to_pylist(), self.words)
        ends = np.concatenate([[0], np.cumsum(of_unit[units.codes])])[units.bounds]
        counts = np.diff(ends)
        counts[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
        for i in np.flatnonzero(marked):
            counts[i] = self.whole([texts[int(i)].as_py()])[0]
        return counts


@lru_cache(maxsize=4)
def piece_counter(path: str) -> PieceCounter:
    """The counter of a model file, made once in each worker process."""
    return PieceCounter(path)


def frequent_word_counts(texts: DataFrame, model: str, text: str = "text") -> tuple[list[bytes], list[int]]:
    """``(words, token counts)`` of the commonest words in a bounded sample of ``texts``."""
    rows = texts.select(F.substring(F.col(text), 1, SAMPLE_CHARS).alias("text")).where("text is not null").take(SAMPLE_TEXTS)
    if not rows:
        return [], []
    units = Units(*utf8_parts(pa.array([" " + r["text"] for r in rows])), SPACE)
    often = np.argsort(-np.bincount(units.codes), kind="stable")[:FREQUENT_WORDS]
    words = units.distinct.take(pa.array(often)).to_pylist()
    return words, piece_counter(model).words(words)


def token_counts(documents: DataFrame, model: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """``documents`` without ``text``, with the token count of the whole text in ``to``.

    A null text counts as empty, and an empty text has no tokens.  Begin and end tokens
    are not added, and strings such as ``<s>`` inside a text are ordinary text.  Every
    row gives one row, repeated rows too; an empty table gives an empty one.  ``to``
    must not be a column already.
    """
    words, counts = frequent_word_counts(documents, model, text)
    shared = documents.sparkSession.sparkContext.broadcast((words, np.array([*counts, 0], np.int32)))

    def count(texts: pa.Array) -> list[pa.Array]:
        words, counts = shared.value
        return [pa.array(piece_counter(model).count(texts, pa.array(words, pa.large_binary()), counts))]

    return with_text_columns(documents, text, count, StructType().add(to, "long"), keep_text=False)

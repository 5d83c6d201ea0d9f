"""Encode whole texts to the ids of a SentencePiece model, and decode them again.

Words are encoded in batches with a Viterbi search in numpy.  Words of equal length
advance together, one character at a time.  Rolling hashes of all their substrings probe
the sorted hashes of the model's pieces, and for every position the best piece that ends
there is kept with a pointer back to where it begins.

A model of merges has no best sum of scores: its segmentation is the one in which no two
neighbours would have been merged differently.  Exactly one piece at each position can
follow the segmentation before it in this way, so that is what the search looks for.
Whether one piece can follow another is worked out once per pair and remembered.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import Units, WordCache, byte_set, ragged, utf8_parts

SPACE = byte_set(b" ")
MARK = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
PAIR_SHIFT = 32
BATCH_WORDS = 4096
# Long words of which fewer than this many have the same length are searched one by one.
LONG_WORD, FEW_WORDS = 64, 16
# What a worker process remembers: encoded words, and pairs of pieces.  Both take about 200
# bytes each, so texts with ever new words don't fill its memory.
KNOWN_WORDS, KNOWN_PAIRS = 200_000, 300_000
SLICE_BYTES = 2 << 20


def substring_hash(codes: np.ndarray) -> np.ndarray:
    """Rolling hashes of the prefixes of each row of characters."""
    prefixes = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        prefixes[:, i + 1] = prefixes[:, i] * BASE + codes[:, i]
    return prefixes


class PieceCodec:
    """Encodes and decodes with the merge model (BPE with byte fallback) at ``path``."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.strings = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.id_of = {self.strings[i]: i for i in plain}
        self.score = {self.strings[i]: model.get_score(i) for i in plain}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.longest = max(map(len, self.id_of))
        by_size: dict[int, list[int]] = {}
        for i in plain:
            by_size.setdefault(len(self.strings[i]), []).append(i)
        self.tables = {}
        for length, ids in by_size.items():
            codes = np.array([[ord(c) for c in self.strings[i]] for i in ids], np.uint64)
            keys = substring_hash(codes)[:, -1]
            order = np.argsort(keys)
            self.tables[length] = keys[order], np.array(ids, np.int64)[order]
        self.fits: dict[int, bool] = {}  # whether the second piece of a pair can follow the first
        self.known = WordCache(KNOWN_WORDS)
        written = [b"" if model.is_control(i) else s.replace(MARK, " ").encode() for i, s in enumerate(self.strings)]
        for byte, i in enumerate(self.byte_ids.tolist()):
            written[i] = bytes([byte])
        self.lengths = np.array([len(w) for w in written])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.written = np.frombuffer(b"".join(written), np.uint8)

    def _string(self, piece: int) -> str:
        return self.strings[piece] if piece < len(self.strings) else chr(piece - len(self.strings))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends with just these two."""
        parts = [*left, *right]
        while True:
            best = max(
                ((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score),
                default=None,
            )
            if best is None:
                return parts == [left, right]
            at = -best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, which = np.unique(left << PAIR_SHIFT | right, return_inverse=True)
        return np.fromiter(map(self._pair_fits, pairs.tolist()), bool, len(pairs))[which]

    def _pair_fits(self, pair: int) -> bool:
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            known = self._stay_apart(self._string(pair >> PAIR_SHIFT), self._string(pair & ((1 << PAIR_SHIFT) - 1)))
            self.fits[pair] = known
        return known

    def _segment(self, codes: np.ndarray) -> list[list[int]]:
        """The pieces of words of equal length, given as rows of characters."""
        count, length = codes.shape
        prefixes = substring_hash(codes)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.longest, BASE)]))
        last = np.zeros((count, length + 1), np.int64)  # the piece that ends at each position
        back = np.zeros((count, length + 1), np.int64)  # and where it begins
        for end in range(1, length + 1):
            is_open, open_rows = np.ones(count, bool), np.arange(count)
            for size in range(min(end, self.longest), 0, -1):
                if size not in self.tables and size > 1:
                    continue
                start = end - size
                keys, ids = self.tables.get(size, (np.zeros(1, np.uint64), np.zeros(1, np.int64)))
                sought = prefixes[open_rows, end] - prefixes[open_rows, start] * powers[size]
                at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
                hit = keys[at] == sought
                piece = ids[at]
                if size == 1:  # a character that is no piece stands for itself
                    piece = np.where(hit, piece, len(self.strings) + codes[open_rows, start].astype(np.int64))
                    hit[:] = True
                rows, piece = open_rows[hit], piece[hit]
                if start and size > 1 and len(rows):
                    good = self._can_follow(last[rows, start], piece)
                    rows, piece = rows[good], piece[good]
                last[rows, end], back[rows, end] = piece, start
                if len(rows):
                    is_open[rows] = False
                    open_rows = np.flatnonzero(is_open)
                if not len(open_rows):
                    break
        found: list[list[int]] = []
        for pieces, begins in zip(last.tolist(), back.tolist(), strict=True):
            word, end = [], length
            while end:
                word.append(pieces[end])
                end = begins[end]
            found.append(word[::-1])
        return found

    def _segment_alone(self, word: str) -> list[int]:
        """The pieces of one long word: the same search without a batch to share it."""
        last, back = [0] * (len(word) + 1), [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.id_of.get(word[start:end])
                if piece is None and start < end - 1:
                    continue
                if piece is None:  # a character that is no piece stands for itself
                    piece = len(self.strings) + ord(word[start])
                if not start or start == end - 1 or self._pair_fits(last[start] << PAIR_SHIFT | piece):
                    last[end], back[end] = piece, start
                    break
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end = back[end]
        return found[::-1]

    def _words(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode("utf-8").replace(" ", MARK) for w in words]
        encoded: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, t in enumerate(texts):
            by_length.setdefault(len(t), []).append(i)
        for length, members in by_length.items():
            if length >= LONG_WORD and len(members) < FEW_WORDS:
                for i in members:
                    encoded[i] = self._ids(self._segment_alone(texts[i]))
                continue
            for i in range(0, len(members), BATCH_WORDS):
                part = members[i : i + BATCH_WORDS]
                codes = np.frombuffer("".join(texts[j] for j in part).encode("utf-32-le"), "<u4").reshape(-1, length)
                for j, pieces in zip(part, self._segment(codes.astype(np.uint64)), strict=True):
                    encoded[j] = self._ids(pieces)
        return encoded

    def _ids(self, pieces: list[int]) -> bytes:
        if max(pieces) >= len(self.strings):
            pieces = [
                i
                for p in pieces
                for i in ([p] if p < len(self.strings) else self.byte_ids[list(self._string(p).encode())].tolist())
            ]
        return np.array(pieces, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of whole texts."""
        # The model puts a space before every text, but for an empty one.
        spaced = pa.array([" " + t.replace(MARK, " ") if t else "" for t in texts.to_pylist()], pa.large_string())
        units = Units(*utf8_parts(spaced), SPACE)
        of_unit = self.known.values(units.distinct.to_pylist(), self._words)
        table = np.frombuffer(b"".join(of_unit), "<u4")
        lengths = np.fromiter((len(b) // 4 for b in of_unit), np.int64, len(of_unit))
        starts = np.cumsum(lengths) - lengths
        ends = np.concatenate([[0], np.cumsum(lengths[units.codes])])
        return table[ragged(starts[units.codes], lengths[units.codes])], ends[units.bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids."""
        data = self.written[ragged(self.starts[ids], self.lengths[ids])].tobytes()
        return data.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=4)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, made once in each worker process."""
    return PieceCodec(path)


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One row of little-endian 32-bit ids for each text."""
    data = ids.astype("<u4").tobytes()
    return pa.array([data[4 * a : 4 * b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def encode_pieces(documents: DataFrame, model: str, text: str = "text", to: str = "ids") -> DataFrame:
    """``documents`` with the ids of every whole text in ``to``: binary, four little-endian bytes an id.

    The ids are those of the sentencepiece library, without begin and end ids.  A null or
    empty text has none.  The model takes the character ``▁`` for a space.  Repeated rows
    stay, and an empty table gives an empty one.  ``to`` must not be a column already.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [as_binary(*piece_codec(model).encode(texts))]

    return with_text_columns(documents, text, encode, StructType().add(to, "binary"), slice_bytes=SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of every row's ``ids`` in ``to``; null ids give an empty text."""

    def decode(column: pa.Array) -> list[pa.Array]:
        codec = piece_codec(model)
        return [pa.array([codec.decode(np.frombuffer(b or b"", "<u4")) for b in column.to_pylist()], pa.string())]

    return with_text_columns(encoded, ids, decode, StructType().add(to, "string"), slice_bytes=SLICE_BYTES)


def with_round_trip(documents: DataFrame, model: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``documents`` with the results of both :func:`encode_pieces` and :func:`decode_pieces`, in one map task."""

    def both(texts: pa.Array) -> list[pa.Array]:
        codec = piece_codec(model)
        found, offsets = codec.encode(texts)
        back = [codec.decode(found[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [as_binary(found, offsets), pa.array(back, pa.string())]

    return with_text_columns(documents, text, both, StructType().add(ids, "binary").add(decoded, "string"), slice_bytes=SLICE_BYTES)

"""Token ids of whole texts, exactly as a public tokenizer file gives them.

Byte-pair tokenizers that split texts at white space give a word the same ids wherever
it stands.  So each distinct word is encoded once by the tokenizers library, kept in a
cache of the worker process, and looked up for every occurrence.  Texts in which white
space is not plain ASCII, or which may hold a special token's string, are given to the
library whole.

Most of the time goes into words not seen before.  For tokenizers that drop white space and
case and mark word ends, tiktoken's merge loop gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.llm.text_units import CACHED_WORDS, Units, WordCache, byte_set, ragged, utf8_parts

WHITE_SPACE = byte_set(b" \t\n\v\f\r")
# Characters that some patterns take for white space, besides the ASCII ones above.
OTHER_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"


# Characters for which Unicode normalisation changes nothing and every library agrees on lower case.
OTHER_LETTERS = r"[^\x{01}-\x{12f}\x{131}-\x{17f}]"
WORD_END = "\0"


class WordMerges:
    """Encodes words by the vocabulary of a tokenizer that marks word ends."""

    def __init__(self, pattern: str, suffix: str, vocabulary: dict[str, int]):
        import regex
        import tiktoken

        # In the vocabulary, printable bytes stand for themselves and the others follow from U+0100 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, rank in vocabulary.items():
            plain = token.removesuffix(suffix)
            ranks[bytes(byte_of[c] for c in plain) + (b"" if plain == token else WORD_END.encode())] = rank
        self.pieces = regex.compile(pattern)
        self.divider_id = ranks[b"\n"]  # no word holds a line end
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}\n]+{WORD_END}|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> list[bytes]:
        text = b"\n".join([w.strip() for w in words]).decode("utf-8").lower()
        ids = self.merges.encode_to_numpy(self.pieces.sub(rf"\g<0>{WORD_END}", text), disallowed_special=())
        return divided(ids.astype("<u4"), self.divider_id)


def word_merges(library) -> WordMerges | None:
    """The quicker encoder for ``library``, if it is of that kind and both agree on all ASCII words of its vocabulary."""
    made = json.loads(library.to_str())
    model, suffix = made["model"], made["model"].get("end_of_word_suffix")
    steps = [n["type"] for n in (made["normalizer"] or {}).get("normalizers", [])]
    split, *after = (made["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    drops_rest = split.get("type") == "Split" and split["behavior"] == "Removed" and split["invert"]
    if not (suffix and steps == ["NFC", "Replace", "Lowercase"] and drops_rest and [a["type"] for a in after] == ["ByteLevel"]):
        return None
    quick = WordMerges(split["pattern"]["Regex"], suffix, model["vocab"])
    words = [t.removesuffix(suffix) for t in model["vocab"] if t.endswith(suffix) and t.isascii()]
    ids = quick.encode([w.encode() for w in words])
    expected = library.encode_batch_fast(words, add_special_tokens=False)
    return quick if all(np.array(e.ids, "<u4").tobytes() == i for e, i in zip(expected, ids, strict=True)) else None


def divided(ids: np.ndarray, divider_id: int) -> list[bytes]:
    """The ids between the dividers, as bytes."""
    cuts = (4 * np.flatnonzero(ids == divider_id)).tolist()
    data = ids.tobytes()
    return [data[a:b] for a, b in zip([0, *[c + 4 for c in cuts]], [*cuts, len(data)], strict=True)]


class TextEncoder:
    """Encodes Arrow arrays of texts with the tokenizer file at ``path``."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        added = self.library.get_added_tokens_decoder()
        self.unsafe = "|".join([OTHER_SPACE, *[pc_escape(t.content) for t in added.values()]])
        plain = [(i, t.content) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        # The library cuts a text at such a token first, so words around it don't touch.
        self.divider_id, self.divider = plain[0] if plain else (None, "")
        self.known = WordCache(cached_words)
        self.quick = word_merges(self.library)

    def _library_ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        return self.known.values(words, self._missing_ids)

    def _missing_ids(self, words: list[bytes]) -> list[bytes]:
        if self.quick is None or not words:
            return self._all_divided_ids(words)
        other = pc.match_substring_regex(pa.array(words, pa.large_binary()).cast(pa.large_string()), OTHER_LETTERS)
        other = other.to_numpy(zero_copy_only=False).tolist()
        ids = self.quick.encode([b"" if o else w for w, o in zip(words, other, strict=True)])
        slow = iter(self._all_divided_ids([w for w, o in zip(words, other, strict=True) if o]))
        return [next(slow) if o else i for i, o in zip(ids, other, strict=True)]

    def _all_divided_ids(self, words: list[bytes]) -> list[bytes]:
        return [ids for i in range(0, len(words), 2_000) for ids in self._divided_ids(words[i : i + 2_000])]

    def _divided_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, from one call for all of them (a call per word is slow)."""
        if self.divider_id is None:
            return self._library_ids([w.decode("utf-8") for w in words])
        text = self.divider.encode().join(words).decode("utf-8")
        ids = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        return divided(ids, self.divider_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of all texts in a row, and where each text's ids begin."""
        texts = texts.fill_null("")
        unsafe = pc.match_substring_regex(texts, self.unsafe).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(unsafe)
        if len(whole):
            plain = pc.if_else(pa.array(unsafe), "", texts)
        else:
            plain = texts
        data, offsets = utf8_parts(plain)
        units = Units(data, offsets, WHITE_SPACE)
        of_word = self._word_ids(units.words())
        extra = self._library_ids([texts[int(i)].as_py() for i in whole])
        table = np.frombuffer(b"".join([*of_word, *extra]), dtype="<u4")
        lengths = np.fromiter(map(len, [*of_word, *extra]), np.int64, len(of_word) + len(extra)) // 4
        codes, bounds = units.codes.astype(np.int64), units.bounds
        if len(whole):  # a text given to the library whole is one unit
            codes = np.insert(codes, bounds[whole], len(of_word) + np.arange(len(whole)))
            bounds = bounds + np.concatenate([[0], np.cumsum(unsafe)])
        starts = np.cumsum(lengths) - lengths
        ids = table[ragged(starts[codes], lengths[codes])]
        ends = np.concatenate([[0], np.cumsum(lengths[codes])])
        return ids, ends[bounds]


def pc_escape(literal: str) -> str:
    """``literal`` as a pattern that matches it, for Arrow's regular expressions."""
    return "".join(f"\\x{{{ord(c):x}}}" for c in literal)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, made once in each worker process."""
    return TextEncoder(path)


def with_end_id(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))

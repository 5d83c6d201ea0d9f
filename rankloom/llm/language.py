"""Identify the language of whole texts with a small convolutional network over bytes.

The network reads a window of bytes: each byte becomes a short learned vector, filters of
several widths slide over them, each filter keeps its largest response in the window, and
a softmax over the languages follows.  A text is cut into windows from its first to its
last byte, and its windows' probabilities are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankloom.llm.labelled_sample import sample_by_label
from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import ragged, utf8_parts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # of each width
BYTE_DIMS = 8
UNDETERMINED = "und"
SAMPLED_TEXTS = 600  # of each language
SAMPLED_WINDOWS = 3  # of each sampled text
STEPS, BATCH, RATE = 500, 96, 0.01
INFERENCE_WINDOWS = 128


@dataclass
class LanguageModel:
    """Weights of the network; ``languages`` are in the order of its outputs."""

    languages: list[str]
    vectors: np.ndarray  # byte -> BYTE_DIMS
    filters: np.ndarray  # widest width * BYTE_DIMS -> filter; zero beyond a filter's width
    bias: np.ndarray
    output: np.ndarray  # filter -> language
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every position of ``windows`` (n, WINDOW): (n, positions, filters)."""
        widest = max(WIDTHS)
        embedded = self.vectors[windows].reshape(len(windows), -1)
        places = np.lib.stride_tricks.sliding_window_view(embedded, widest * BYTE_DIMS, axis=1)[:, ::BYTE_DIMS]
        return (places.reshape(-1, widest * BYTE_DIMS) @ self.filters).reshape(len(windows), -1, self.filters.shape[1])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.responses(windows).max(axis=1) + self.bias, 0)
        return softmax(pooled @ self.output + self.output_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def fit_language_model(windows: np.ndarray, labels: list[str], seed: int = 0) -> LanguageModel:
    """Train on byte windows (n, WINDOW) and their languages, by Adam on the cross entropy."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    widest, kinds = max(WIDTHS), FILTERS * len(WIDTHS)
    within = np.repeat([[k < w for w in WIDTHS for _ in range(FILTERS)] for k in range(widest)], BYTE_DIMS, axis=0)

    def small(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    model = LanguageModel(
        languages,
        small(256, BYTE_DIMS) * 16,
        small(widest * BYTE_DIMS, kinds) * within.astype(np.float32),
        np.zeros(kinds, np.float32),
        small(kinds, len(languages)),
        np.zeros(len(languages), np.float32),
    )
    weights = [model.vectors, model.filters, model.bias, model.output, model.output_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = random.integers(0, len(windows), BATCH)
        batch = windows[rows]
        responses = model.responses(batch)
        best = responses.argmax(axis=1)
        raw = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + model.bias
        pooled = np.maximum(raw, 0)
        error = softmax(pooled @ model.output + model.output_bias)
        error[np.arange(BATCH), target[rows]] -= 1
        error /= BATCH
        back = (error @ model.output.T) * (raw > 0)
        # Only the position that won the pooling passes its error on.
        read = batch[np.arange(BATCH)[:, None, None], best[:, :, None] + np.arange(widest)]
        seen = model.vectors[read].reshape(BATCH, kinds, -1)
        to_filters = np.einsum("nfd,nf->df", seen, back) * within
        to_read = (back[:, :, None] * model.filters.T[None]).reshape(-1, BYTE_DIMS)
        flat = read.reshape(-1)
        to_vectors = np.stack([np.bincount(flat, to_read[:, d], 256) for d in range(BYTE_DIMS)], axis=1)
        gradients = [to_vectors, to_filters, back.sum(0), pooled.T @ error, error.sum(0)]
        rate = RATE * (1 - step / (STEPS + 1))
        for w, m, s, g in zip(weights, means, squares, gradients, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, text)``: where windows that cover every text begin, and whose they are.

    The last window of a text ends with it; a text shorter than a window has one window.
    """
    sizes = np.diff(offsets)
    number = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), number)
    starts = ragged(np.zeros(len(sizes), np.int64), number) * WINDOW
    return offsets[text] + np.minimum(starts, np.maximum(0, sizes[text] - WINDOW)), text


def window_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The windows at ``starts``, filled with zeros from their text's end on."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0)


def language_scores(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """(texts, languages): each whole text's mean probabilities; zeros for an empty one."""
    data, offsets = utf8_parts(texts)
    starts, text = text_windows(data, offsets)
    ends = offsets[1:][text]
    total = np.zeros((len(texts), len(model.languages)))
    for i in range(0, len(starts), INFERENCE_WINDOWS):
        part = slice(i, i + INFERENCE_WINDOWS)
        np.add.at(total, text[part], model.probabilities(window_bytes(data, starts[part], ends[part])))
    return total / np.maximum(1, np.bincount(text, minlength=len(texts)))[:, None]


def train_language_model(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Fit on a bounded sample: windows of about ``SAMPLED_TEXTS`` texts of each language.

    Rows without a text or a language are not used.  Windows lie anywhere in a text.
    Without any such row the model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    sample, _ = sample_by_label(rows.where("length(text) > 0"), "label", "key", SAMPLED_TEXTS)
    begins = [
        F.expr(f"1 + pmod(xxhash64(key, {i}), greatest(1, length(text) - {WINDOW}))").cast("int") for i in range(SAMPLED_WINDOWS)
    ]
    cut = F.explode(F.array(*[F.substring("text", b, F.lit(WINDOW)) for b in begins]))
    taken = sorted(map(tuple, sample.select("label", cut.alias("text")).collect()))
    if not taken:
        return LanguageModel([], *[np.zeros(0)] * 5)
    data, offsets = utf8_parts(pa.array([t for _, t in taken]))
    return fit_language_model(window_bytes(data, offsets[:-1], offsets[1:]), [label for label, _ in taken])


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, from the whole text alone.

    ``score`` is the probability of the language predicted.  A text that is null or has
    no letter gives ``und`` and 0, and so do all texts if the model knows no language.  Repeated rows stay; an empty table gives an empty one.
    Other columns may hold anything, but must not have these two names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        if not shared.value.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        scores = language_scores(shared.value, texts)
        known = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        languages = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        best = np.where(known, scores.argmax(axis=1), -1)
        return [pa.array(languages[best], pa.string()), pa.array(np.minimum(1.0, scores.max(axis=1)) * known)]

    return with_text_columns(documents, text, predict, StructType().add("lang_pred", "string").add("score", "double"))

"""Score whole texts for toxicity with a factorization machine over hashed terms.

A text is the set of its terms: its lower-cased words and, as insults are inflected in many
languages, the beginnings of longer words.  Terms are hashed into buckets.  The machine
gives every informative bucket a weight and a short vector; two words that occur together add the
product of their vectors.  So it can learn that an insult next to the mention of a group
is worse than either alone, which a sum of word weights misses.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rankloom.llm.labelled_sample import sample_by_label
from rankloom.llm.text_columns import with_text_columns
from rankloom.llm.text_units import Units, byte_set, utf8_parts
from rankloom.session import cut_lineage

BUCKET_BITS = 20
MOST_TERMS = 512
LEAST_TEXTS = 3  # of the sample that must hold a term
FACTORS = 8
SAMPLED_TEXTS = 2_500  # of each label
STEMS = (4, 5, 6, 7)  # bytes of a longer word that are a term too
STEPS, RATE, PENALTY = 300, 0.05, 1e-4
LEAST_GAIN = 0
SPACE = byte_set(b" ")
# Words are runs of letters: upper case becomes lower case, other ASCII a space.
LOWERED = np.array(
    [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), dtype=np.uint8
)


def word_buckets(words: list[bytes]) -> np.ndarray:
    """One row per word: the buckets of the word and of its stems, -1 where it has none."""
    size = len(words)
    terms = [(w or None for w in words), *[(w[:n] + b"*" if len(w) > n else None for w in words) for n in STEMS]]
    hashed = [
        np.fromiter((-1 if t is None else zlib.crc32(t) >> (32 - BUCKET_BITS) for t in column), np.int64, size)
        for column in terms
    ]
    return np.stack(hashed, axis=1)


def text_terms(texts: pa.Array, term_of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text, term)``: the different terms of each text, as buckets or as ``term_of`` names them."""
    data, offsets = utf8_parts(texts)
    units = Units(LOWERED[data], offsets, SPACE)
    buckets = word_buckets([w.strip() for w in units.distinct.to_pylist()])
    terms = buckets if term_of is None else np.where(buckets >= 0, term_of[buckets], -1)
    telling = (terms >= 0).any(axis=1)[units.codes]
    text = np.repeat(np.arange(len(texts)), np.diff(units.bounds))[telling]
    pairs = (text[:, None] << BUCKET_BITS | terms[units.codes[telling]])[terms[units.codes[telling]] >= 0]
    pairs = np.unique(pairs)
    return pairs >> BUCKET_BITS, pairs & (1 << BUCKET_BITS) - 1


def term_lists(texts: pa.Array) -> list[pa.Array]:
    """The different buckets of each text, as one column of lists."""
    text, buckets = text_terms(texts)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets, pa.int64()))]


@dataclass
class ToxicityModel:
    """``term_of`` maps a bucket to its place in ``weights`` and ``factors``, or to -1."""

    term_of: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each whole text is toxic."""
        text, terms = text_terms(texts, self.term_of)
        total = self.bias + np.bincount(text, self.weights[terms], len(texts))
        for factor in self.factors.T:
            of_term = factor[terms]
            total += (np.bincount(text, of_term, len(texts)) ** 2 - np.bincount(text, of_term**2, len(texts))) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def informative_terms(found: np.ndarray, texts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Those buckets of ``found`` whose presence says most about the label, by the log-likelihood ratio.

    ``texts`` holds, for labels 0 and 1, the weight of the texts with each bucket, and
    ``sizes`` that of all texts.  A ratio that could be chance among so many terms doesn't count.
    """
    present, total = texts.sum(axis=0), sizes.sum()
    gain = np.zeros(len(found))
    for hit, size in zip(texts, sizes, strict=True):
        for part, whole in ((hit, present), (size - hit, total - present)):
            gain += 2 * part * np.log(np.maximum(part, 1e-9) / np.maximum(whole * size / total, 1e-9))
    best = np.argsort(-gain, kind="stable")[:MOST_TERMS]
    return found[best[gain[best] > LEAST_GAIN + 2 * np.log(max(1, len(found)))]]


def fit_toxicity_model(
    chosen: np.ndarray, present: np.ndarray, toxic: np.ndarray, importance: np.ndarray, seed: int = 0
) -> ToxicityModel:
    """Train by Adam on the log loss.

    ``present`` says which of the ``chosen`` buckets each text has.  Texts have the labels 0
    and 1 in ``toxic`` and are weighted by ``importance``.
    """
    term_of = np.full(1 << BUCKET_BITS, -1, np.int64)
    term_of[chosen] = np.arange(len(chosen))
    share = (importance / importance.sum()).astype(np.float32)
    random = np.random.default_rng(seed)
    bias = np.zeros(1, np.float32)
    weights = np.zeros(len(chosen), np.float32)
    factors = (0.01 * random.standard_normal((len(chosen), FACTORS))).astype(np.float32)
    learned = [bias, weights, factors]
    means, squares = [np.zeros_like(w) for w in learned], [np.zeros_like(w) for w in learned]
    for step in range(1, STEPS + 1):
        sums = present @ factors
        total = bias + present @ weights + ((sums**2).sum(1) - present @ (factors**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic) * share
        to_weights = present.T @ error
        to_factors = present.T @ (error[:, None] * sums) - to_weights[:, None] * factors
        gradients = [error.sum(keepdims=True), to_weights + PENALTY * weights, to_factors + PENALTY * factors]
        for w, m, s, g in zip(learned, means, squares, gradients, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(term_of, float(bias[0]), weights.astype(float), factors.astype(float))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic"
) -> ToxicityModel:
    """Fit on a bounded sample: about ``SAMPLED_TEXTS`` whole texts of each label.

    A row counts for as many as it stands for in ``labels``.  Rows with a null label or
    text are not used.  Without any other, the model takes no text for toxic.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    sample, shares = sample_by_label(known, "label", "key", SAMPLED_TEXTS)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    # The sample's size is bounded, so its keys can go to every scan of the texts.
    rows = texts.join(F.broadcast(sample), "key").select("key", "label", "text")
    termed = cut_lineage(with_text_columns(rows, "text", term_lists, StructType().add("terms", ArrayType(LongType())), False), "terms")
    held = {r["label"]: r["n"] for r in termed.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not held:
        return ToxicityModel(np.full(1 << BUCKET_BITS, -1, np.int64), -np.inf, np.zeros(0), np.zeros((0, FACTORS)))
    # No text or list of all its terms is collected: first one row per bucket, then the chosen terms of each text.
    hits = [F.count_if(F.col("label") == y).alias(f"n{y}") for y in (0, 1)]
    counted = termed.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), *hits)
    common = counted.where(F.col("n") >= LEAST_TEXTS).select("term", "n0", "n1").toArrow().sort_by("term")
    weight = np.array([1 / shares.get(y, 1) for y in (0, 1)])
    weight *= sum(held.values()) / sum(n / shares[y] for y, n in held.items())
    with_term = np.stack([common[f"n{y}"].to_numpy() * weight[y] for y in (0, 1)])
    chosen = informative_terms(common["term"].to_numpy(), with_term, weight * [held.get(y, 0) for y in (0, 1)])
    wanted = F.array(*[F.lit(int(t)) for t in chosen]).cast("array<bigint>")
    texts_terms = sorted(map(tuple, termed.select("key", "label", F.array_intersect("terms", wanted)).collect()))
    place = {int(t): i for i, t in enumerate(chosen)}
    present = np.zeros((len(texts_terms), len(chosen)), np.float32)
    for row, (_, _, terms) in zip(present, texts_terms, strict=True):
        row[[place[t] for t in terms]] = 1
    toxic = np.array([y for _, y, _ in texts_terms])
    return fit_toxicity_model(chosen, present, toxic, np.array([1 / shares[y] for y in toxic]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """``documents`` with the probability in ``to`` that the whole text is toxic.

    A null text is scored as an empty one.  Repeated rows stay, and an empty table gives
    an empty one.  ``to`` must not be a column already.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = StructType().add(to, "double")
    return with_text_columns(documents, text, lambda texts: [pa.array(shared.value.scores(texts))], fields)

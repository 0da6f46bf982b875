"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). The model has a
fixed size, so scoring is a single pass over the documents without a shuffle.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import to_list_array, map_texts
from tallyhouse.llm.logistic import sigmoid
from tallyhouse.llm.samples import SampleLimits, collect_labelled_examples

HASH_BITS = 20
# The hashed features are followed by the intercept and a feature that counts bigrams of two identical words.
INTERCEPT_INDEX = 2**HASH_BITS
REPETITION_INDEX = INTERCEPT_INDEX + 1
NUM_FEATURES = REPETITION_INDEX + 1

# Punctuation runs count as words and case is preserved, as both help distinguish low-quality text from prose.
_WORD_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. ``alpha`` and ``beta`` control the learning rate.

    Training makes full passes over the examples until it reaches ``updates`` updates or ``max_passes`` passes.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01
    updates: int = 20_000
    max_passes: int = 10


def vectorize_ngrams(text: bytes, max_words: int) -> SparseVector:
    """Return a text's hashed n-gram features as (indices, values).

    Values are square roots of relative frequencies, which makes long and short texts comparable.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, _WORD_PATTERN.findall(text)), np.uint64
    )
    ngram_hashes = [word_hashes]
    for offset in range(1, max_words):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
        )
    buckets = (np.concatenate(ngram_hashes) >> np.uint64(64 - HASH_BITS)).astype(
        np.int32
    )
    indices, counts = np.unique(buckets, return_counts=True)
    total = max(len(buckets), 1)
    counts = np.append(
        counts, [total, np.count_nonzero(word_hashes[1:] == word_hashes[:-1])]
    )
    return np.append(indices, [INTERCEPT_INDEX, REPETITION_INDEX]), np.sqrt(
        counts / total
    )


def fit_ftrl(
    vectors: Sequence[SparseVector], labels: Sequence[int], settings: FtrlSettings
) -> np.ndarray:
    """Fit the weights with one update per example per pass. The L1 penalty leaves most of them exactly zero."""
    z = np.zeros(NUM_FEATURES)
    grad_sq_sum = np.zeros(NUM_FEATURES)

    def compute_weights(z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        denominator = (
            settings.beta + np.sqrt(grad_sq_sum)
        ) / settings.alpha + settings.l2
        return (np.clip(z, -settings.l1, settings.l1) - z) / denominator

    for _ in range(
        min(settings.max_passes, math.ceil(settings.updates / max(len(labels), 1)))
    ):
        for (indices, values), label in zip(vectors, labels, strict=True):
            old_z = z[indices]
            old_sq_sum = grad_sq_sum[indices]
            weights = compute_weights(old_z, old_sq_sum)
            gradient = (sigmoid(weights @ values) - label) * values
            grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
            z[indices] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha * weights
            )
    return compute_weights(z, grad_sq_sum).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    max_words: int

    def probability(self, text: bytes) -> float:
        indices, values = vectorize_ngrams(text, self.max_words)
        return sigmoid(self.weights[indices] @ values)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_words: int = 2,
    bound: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train on n-grams of up to ``max_words`` words, using a sample of the labelled documents limited by ``bound``.

    ``documents`` has doc_id and text, and ``labels`` has doc_id and label (1 = good). Other columns, null labels and
    null ids are ignored, and duplicate rows count once. With no training examples, every text scores 0.5.
    """

    def vectorize_batch(texts: list[bytes]) -> pa.Array:
        indices, values = zip(*(vectorize_ngrams(text, max_words) for text in texts))
        columns = [to_list_array(indices, np.int32), to_list_array(values, np.float32)]
        return pa.StructArray.from_arrays(columns, ["slots", "values"])

    features = map_texts(
        "text", vectorize_batch, "struct<slots: array<int>, values: array<float>>"
    )
    examples = collect_labelled_examples(documents, labels, features, bound)
    vectors = [
        (row["slots"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["features"]
    ]
    return QualityModel(
        fit_ftrl(vectors, examples["label"].to_pylist(), settings), max_words
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the untruncated text is good. Null and empty texts use only the intercept."""
    return map_texts(
        text,
        lambda texts: pa.array(map(model.probability, texts), pa.float64()),
        "double",
    )

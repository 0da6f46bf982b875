"""A toxicity classifier: a factorization machine over hashed term features.

Each term has a weight and a latent vector, and each pair of terms in a text adds the dot product of their vectors
(Rendle, "Factorization Machines", ICDM 2010). An insult and a group name can thus be toxic together but harmless alone.
Features are binary and not length-normalised, so insults are not diluted in long texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyhouse.llm.batches import to_list_array, map_texts
from tallyhouse.llm.logistic import AdaGrad, sigmoid
from tallyhouse.llm.samples import SampleLimits, collect_labelled_examples
from tallyhouse.llm.terms import find_term_indices, term_hashes

# Near-duplicates are detected by comparing runs of sorted word hashes that start at these values.
_RUN_LENGTH = 8
_RUN_STARTS = np.arange(8, dtype=np.int32) * 2**28


@dataclass(frozen=True)
class FactorizationMachineConfig:
    """Hyperparameters for a model of at most ``telling_terms`` + ``common_terms`` terms with ``rank`` factors each.

    The ``telling_*`` fields apply to discriminative terms, which a G-test finds significantly associated with a label.
    Common terms are included because a term may matter only through interactions. Their weights and all latent vectors
    are penalised by ``noise_penalty`` * sqrt(document frequency). This scales with gradient noise, so most end at zero.
    """

    rank: int = 4
    min_g_statistic: float = 15.1
    telling_terms: int = 20_000
    common_terms: int = 50
    telling_penalty: float = 0.2
    noise_penalty: float = 0.5
    rate: float = 0.5
    factor_rate: float = 0.1
    momentum: float = 0.9
    steps: int = 100
    seed: int = 42


class _DocumentTermMatrix:
    """A sparse binary document-term matrix over a sorted vocabulary."""

    def __init__(self, texts: Iterable[np.ndarray], terms: np.ndarray):
        term_indices = [find_term_indices(terms, hashes) for hashes in texts]
        self._text = np.repeat(
            np.arange(len(term_indices)), np.fromiter(map(len, term_indices), np.intp)
        )
        self._term = np.concatenate([np.empty(0, np.intp), *term_indices])
        self._texts = len(term_indices)
        self._terms = len(terms)

    def sum_by_text(self, term_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._text, term_values[self._term], self._texts)

    def sum_by_term(self, text_values: np.ndarray) -> np.ndarray:
        return np.bincount(self._term, text_values[self._text], self._terms)


@dataclass
class FactorizationMachine:
    """Model parameters. ``terms`` holds sorted hashes, each with an entry in ``weights`` and a column in ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, matrix: _DocumentTermMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and factor sums. Squaring the sums gives all pairwise interactions at once."""
        factor_sums = np.array([matrix.sum_by_text(factor) for factor in self.factors])
        linear_part = matrix.sum_by_text(
            self.weights - 0.5 * (self.factors**2).sum(axis=0)
        )
        return (
            sigmoid(self.bias + linear_part + 0.5 * (factor_sums**2).sum(axis=0)),
            factor_sums,
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return self.forward(_DocumentTermMatrix(map(term_hashes, texts), self.terms))[0]


def _drop_near_duplicate_examples(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Drop examples that share a label and a run of hashes with an earlier example.

    Otherwise, many copies of one toxic text would make all its harmless words look discriminative.
    """
    seen, keep_indices = set(), []
    for index, (hashes, label) in enumerate(zip(texts, labels, strict=True)):
        runs = (
            hashes[start : start + _RUN_LENGTH]
            for start in np.searchsorted(hashes, _RUN_STARTS)
        )
        signatures = {(label, run.tobytes()) for run in runs if len(run) == _RUN_LENGTH}
        if seen.isdisjoint(signatures):
            keep_indices.append(index)
        seen |= signatures
    return [texts[index] for index in keep_indices], labels[keep_indices]


def _log_likelihood(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(total, 1))
        for count in (toxic, total - toxic)
    )


def _select_terms(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: FactorizationMachineConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected terms, their document frequencies (at least 2), and a mask of the discriminative ones."""
    terms, counts = np.unique(np.concatenate(texts), return_counts=True)
    terms = terms[counts > 1]
    counts = counts[counts > 1]
    toxic_counts = np.zeros(len(terms))
    for hashes in compress(texts, labels):
        toxic_counts[find_term_indices(terms, hashes)] += 1
    split_ll = _log_likelihood(toxic_counts, counts) + _log_likelihood(
        labels.sum() - toxic_counts, len(labels) - counts
    )
    gain = split_ll - _log_likelihood(labels.sum(), len(labels))
    is_discriminative = 2 * gain > settings.min_g_statistic
    is_discriminative[np.argsort(-gain, kind="stable")[settings.telling_terms :]] = (
        False
    )
    selected = np.union1d(
        np.flatnonzero(is_discriminative),
        np.argsort(-counts, kind="stable")[: settings.common_terms],
    )
    return terms[selected], counts[selected], is_discriminative[selected]


def _soft_threshold(
    values: np.ndarray, norms: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    return values * np.maximum(1 - threshold / np.maximum(norms, 1e-12), 0)


def fit_factorization_machine(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: FactorizationMachineConfig,
) -> FactorizationMachine:
    """Minimise log loss using proximal AdaGrad with momentum and a lasso penalty on each weight and latent vector."""
    if not texts:
        return FactorizationMachine(
            np.empty(0, np.int32), 0.0, np.empty(0), np.empty((settings.rank, 0))
        )
    texts, labels = _drop_near_duplicate_examples(texts, labels)
    terms, counts, is_discriminative = _select_terms(texts, labels, settings)
    noise = settings.noise_penalty * np.sqrt(counts)
    penalties = np.where(is_discriminative, settings.telling_penalty, noise)
    matrix = _DocumentTermMatrix(texts, terms)
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    initial_factors = np.random.default_rng(settings.seed).normal(
        0, 0.05, (settings.rank, len(terms))
    )
    model = FactorizationMachine(terms, prior, np.zeros(len(terms)), initial_factors)
    bias_optimizer = AdaGrad((), settings.rate)
    weight_optimizer = AdaGrad(terms.shape, settings.rate)
    factor_optimizer = AdaGrad(terms.shape, settings.factor_rate)
    previous_params = model.bias, model.weights, model.factors
    for step in range(settings.steps):
        current_params = model.bias, model.weights, model.factors
        lookahead = [
            curr + settings.momentum * (curr - prev)
            for curr, prev in zip(current_params, previous_params)
        ]
        (model.bias, model.weights, model.factors), previous_params = (
            lookahead,
            current_params,
        )
        predicted, factor_sums = model.forward(matrix)
        errors = predicted - labels
        weight_grad = matrix.sum_by_term(errors)
        factor_grad = (
            np.array([matrix.sum_by_term(errors * row) for row in factor_sums])
            - weight_grad * model.factors
        )
        model.bias -= bias_optimizer.step_sizes(errors.sum() ** 2) * errors.sum()
        lr = weight_optimizer.step_sizes(weight_grad**2)
        weights = model.weights - lr * weight_grad
        model.weights = _soft_threshold(weights, np.abs(weights), lr * penalties)
        lr = factor_optimizer.step_sizes((factor_grad**2).sum(axis=0))
        factors = model.factors - lr * factor_grad
        # Ramp up the factor penalty gradually, because vectors at zero have no gradient.
        model.factors = _soft_threshold(
            factors, np.linalg.norm(factors, axis=0), lr * noise * step / settings.steps
        )
    active = (model.weights != 0) | model.factors.any(axis=0)
    return FactorizationMachine(
        terms[active],
        float(model.bias),
        model.weights[active],
        model.factors[:, active],
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    settings: FactorizationMachineConfig = FactorizationMachineConfig(),
) -> FactorizationMachine:
    """Train the model on a sample of the labelled documents, limited by ``bound``.

    ``documents`` needs doc_id and text, and ``labels`` needs doc_id and label (1 = toxic); other columns are ignored.
    Null labels and ids are skipped, and duplicate rows count once. With no training examples, every text scores 0.5.
    """
    features = map_texts(
        "text",
        lambda texts: to_list_array([*map(term_hashes, texts)], np.int32),
        "array<int>",
    )
    examples = collect_labelled_examples(documents, labels, features, bound)
    texts = [row.values.to_numpy() for row in examples["features"]]
    return fit_factorization_machine(texts, examples["label"].to_numpy(), settings)


def toxicity_score(text: Column | str, model: FactorizationMachine) -> Column:
    """Return the probability that the untruncated text is toxic. Null and empty texts are scored on the bias alone."""
    return map_texts(text, lambda texts: pa.array(model.probabilities(texts)), "double")

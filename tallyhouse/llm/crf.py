"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) with begin/inside/outside tags.

Sequences are processed in batches: each time step of a recursion advances all active sequences.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyhouse.llm.logistic import AdaGrad

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Number of hash buckets per feature template.
NUM_HASH_BUCKETS = 2**15
# Score for the invalid OUTSIDE -> INSIDE transition. Each sequence starts from an implicit OUTSIDE tag.
INVALID_TRANSITION_SCORE = -1e4


class PackedSequences:
    """Sequences in time-major layout: all first tokens, then all second tokens and so on, longest sequence first."""

    def __init__(self, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = np.append(0, np.cumsum(batch_sizes))
        self.steps = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        self.place_of_token = step_offsets[time_steps] + np.repeat(
            length_ranks, lengths
        )
        self.token_at_place = np.empty_like(self.place_of_token)
        self.token_at_place[self.place_of_token] = np.arange(len(time_steps))

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) slices of packed positions for each time step after the first."""
        return [
            (slice(a.start, a.start + b.stop - b.start), b)
            for a, b in pairwise(self.steps)
        ]


@dataclass(frozen=True)
class Crf:
    """CRF parameters. ``weights`` is indexed by (template, value, tag); ``transitions`` by (previous tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray, batch: PackedSequences) -> np.ndarray:
        """Return the score of each tag at each packed position. ``features`` is indexed by (template, token)."""
        emissions = sum(
            table.take(values, axis=0)
            for table, values in zip(self.weights, features, strict=True)
        )
        scores = np.ascontiguousarray(
            emissions.take(batch.token_at_place, axis=0).T, np.float64
        )
        scores[:, batch.steps[0]] += self.transitions[OUTSIDE, :, None]
        return scores

    def viterbi(self, features: np.ndarray, batch: PackedSequences) -> np.ndarray:
        """Return each token's tag on the highest-scoring path through its sequence."""
        path_scores = self.scores(features, batch)
        step_pairs = batch.links()
        transitions = self.transitions[:, :, None]
        for prev, curr in step_pairs:
            path_scores[:, curr] += (path_scores[:, None, prev] + transitions).max(
                axis=0
            )
        tags = path_scores.argmax(axis=0)
        for prev, curr in reversed(step_pairs):
            tags[prev] = (
                path_scores[:, prev] + self.transitions[:, tags[curr]]
            ).argmax(axis=0)
        return tags[batch.place_of_token]

    def expectations(
        self, features: np.ndarray, batch: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.scores(features, batch)
        step_pairs = batch.links()
        potentials = np.exp(self.transitions)
        belief = np.exp(scores - scores.max(axis=0))
        belief /= belief.sum(axis=0)
        for prev, curr in step_pairs:
            belief[:, curr] *= potentials.T @ belief[:, prev]
            belief[:, curr] /= belief[:, curr].sum(axis=0)
        counts = np.zeros_like(potentials)
        for prev, curr in reversed(step_pairs):
            joint = belief[:, None, prev] * potentials[:, :, None]
            joint *= belief[:, curr] / np.maximum(
                joint.sum(axis=0), np.finfo(float).tiny
            )
            belief[:, prev] = joint.sum(axis=1)
            counts += joint.sum(axis=2)
        return belief[:, batch.place_of_token], counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    batch: PackedSequences,
    epochs: int = 50,
    lr: float = 0.5,
    l2: float = 0.1,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of the tags with AdaGrad."""
    model = Crf(
        np.zeros((len(features), NUM_HASH_BUCKETS, len(TAGS)), np.float32),
        np.zeros((len(TAGS), len(TAGS))),
    )
    model.transitions[OUTSIDE, INSIDE] = INVALID_TRANSITION_SCORE
    observed = np.zeros_like(model.transitions)
    packed_tags = tags[batch.token_at_place]
    for prev, curr in batch.links():
        np.add.at(observed, (packed_tags[prev], packed_tags[curr]), 1)
    active, inverse = np.unique(
        features + NUM_HASH_BUCKETS * np.arange(len(features))[:, None],
        return_inverse=True,
    )
    weights = model.weights.reshape(-1, len(TAGS))
    weight_optim = AdaGrad((len(active), len(TAGS)), lr)
    transition_optim = AdaGrad(observed.shape, lr)
    for _ in range(epochs):
        errors, expected = model.expectations(features, batch)
        errors[tags, np.arange(len(tags))] -= 1
        gradient = np.column_stack(
            [
                np.bincount(inverse.ravel(), np.tile(row, len(features)))
                for row in errors
            ]
        )
        gradient += l2 * weights[active]
        weights[active] -= weight_optim.step_sizes(gradient**2) * gradient
        model.transitions[:] -= transition_optim.step_sizes(
            (expected - observed) ** 2
        ) * (expected - observed)
    return model

"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over token windows.

A segmentation splits a window into outside tokens (label 0, no emission score) and entities of
bounded length. Its score is the sum of each entity's feature weights for its label, plus a
transition weight for each pair of consecutive labels.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from tallyfold.llm.pii_features import MAX_TOKENS, TokenWindow

OUTSIDE_LABEL = 0
MIN_EXAMPLES_PER_FEATURE = 3
EXAMPLES_PER_STEP = 24
LEARNING_RATE = 0.6
L2_PENALTY = 0.003

_logsumexp = np.logaddexp.reduce


class Entity(NamedTuple):
    """A labelled span of token indices, with an exclusive end."""

    start: int
    end: int
    label: int


class Lattice(NamedTuple):
    """A training window's length, candidate spans (ends, sizes, features) and gold entities."""

    length: int
    ends: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    entities: Sequence[Entity]


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF in which label ``n`` corresponds to ``kinds[n - 1]``.

    Row 0 of ``weights`` is reserved for unknown features and is always 0.
    """

    kinds: Sequence[str]
    row_of_feature: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def rows(self, features: Sequence[str]) -> list[int]:
        """Return each feature's row index in the weight matrix."""
        return [self.row_of_feature.get(feature, 0) for feature in features]

    def decode(self, window: TokenWindow) -> list[Entity]:
        """Return the entities on the Viterbi path, decoding boundaries and labels jointly."""
        shape = (len(window) + 1, len(self.transitions))
        # Indexed by position and label: the best incoming score and previous label for a segment
        # starting there, and the start of the best segment ending there.
        incoming = np.empty(shape)
        prev_labels = np.zeros(shape, int)
        best_starts = np.zeros(shape, int)
        incoming[0] = self.transitions[OUTSIDE_LABEL]
        for end in range(1, len(window) + 1):
            best = np.full(shape[1], -np.inf)
            if starts := window.starts(end):
                rows = [self.rows(window.features(start, end)) for start in starts]
                totals = incoming[starts.start : starts.stop] + self.weights[rows].sum(
                    axis=1
                )
                best, best_starts[end] = totals.max(
                    axis=0
                ), starts.start + totals.argmax(axis=0)
            best[OUTSIDE_LABEL], best_starts[end, OUTSIDE_LABEL] = (
                incoming[end - 1, OUTSIDE_LABEL],
                end - 1,
            )
            trans_scores = best[:, None] + self.transitions
            incoming[end], prev_labels[end] = trans_scores.max(
                axis=0
            ), trans_scores.argmax(axis=0)
        entities, end, label = [], len(window), prev_labels[-1, OUTSIDE_LABEL]
        while end:
            start = int(best_starts[end, label])
            if label != OUTSIDE_LABEL:
                entities.append(Entity(start, end, int(label)))
            end, label = start, prev_labels[start, label]
        return entities[::-1]

    def gradients(self, lattices: Sequence[Lattice]) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected minus observed feature and transition counts using forward-backward."""
        # Pad all windows to the same length with outside tokens, adding at least one to each.
        length = max(lat.length for lat in lattices) + 1
        n_labels = len(self.transitions)
        batch_idx = np.repeat(
            np.arange(len(lattices)), [len(lat.ends) for lat in lattices]
        )
        ends, sizes, features = map(np.concatenate, list(zip(*lattices))[1:4])
        scores = np.full((length + 1, MAX_TOKENS + 1, len(lattices), n_labels), -np.inf)
        scores[ends, sizes, batch_idx, 1:] = self.weights[features, 1:].sum(axis=1)
        scores[1:, 1, :, OUTSIDE_LABEL] = 0

        alpha, alpha_start, beta, beta_start = np.full(
            (4, length + 1, *scores.shape[2:]), -np.inf
        )
        alpha[0, :, OUTSIDE_LABEL], beta[length] = 0, 0
        for end in range(1, length + 1):
            alpha_start[end - 1] = _logsumexp(
                alpha[end - 1, :, :, None] + self.transitions, axis=1
            )
            size = np.arange(1, min(end, MAX_TOKENS) + 1)
            alpha[end] = _logsumexp(alpha_start[end - size] + scores[end, size])
        for start in reversed(range(length)):
            size = np.arange(1, min(length - start, MAX_TOKENS) + 1)
            beta_start[start] = _logsumexp(
                scores[start + size, size] + beta[start + size]
            )
            beta[start] = _logsumexp(
                self.transitions + beta_start[start, :, None, :], axis=2
            )
        log_z = alpha[length, :, OUTSIDE_LABEL]

        path_scores = (
            alpha_start[ends - sizes, batch_idx]
            + scores[ends, sizes, batch_idx]
            + beta[ends, batch_idx]
        )
        span_grad = np.exp(path_scores - log_z[batch_idx, None])
        span_grad[:, OUTSIDE_LABEL] = 0
        trans_log_probs = (
            alpha[..., None]
            + self.transitions
            + beta_start[..., None, :]
            - log_z[:, None, None]
        )
        trans_grad = np.exp(trans_log_probs).sum(axis=(0, 1))
        for i, lattice in enumerate(lattices):
            for start, end, label in lattice.entities:
                span_grad[
                    (batch_idx == i) & (ends == end) & (sizes == end - start), label
                ] -= 1
            for transition in pairwise(_label_path(lattice.entities, length)):
                trans_grad[transition] -= 1
        feature_grads = (np.repeat(column, features.shape[1]) for column in span_grad.T)
        weight_grads = [
            np.bincount(features.ravel(), g, len(self.weights)) for g in feature_grads
        ]
        return np.stack(weight_grads, axis=1), trans_grad


def _label_path(entities: Sequence[Entity], length: int) -> Iterator[int]:
    """Yield a segmentation's label sequence, preceded by an initial outside label."""
    prev_end = -1
    for start, end, label in entities:
        yield from [*[OUTSIDE_LABEL] * (start - prev_end), label]
        prev_end = end
    yield from [OUTSIDE_LABEL] * (length - prev_end)


def candidates(window: TokenWindow) -> list[tuple[int, int]]:
    """Return the start and end of every candidate entity span."""
    return [
        (start, end)
        for end in range(1, len(window) + 1)
        for start in window.starts(end)
    ]


def fit_semi_crf(
    examples: Sequence[tuple[TokenWindow, Sequence[Entity]]],
    kinds: Sequence[str],
    epochs: int = 5,
) -> SemiCrf:
    """Maximise the L2-regularised conditional likelihood of the gold segmentations with AdaGrad."""
    vocab: dict[str, int] = {}
    lattices, example_counts = [], Counter()
    for window, entities in examples:
        spans = candidates(window)
        span_features = (window.features(*span) for span in spans)
        feature_ids = np.int32(
            [
                [vocab.setdefault(f, len(vocab)) for f in names]
                for names in span_features
            ]
        )
        example_counts.update(set(feature_ids.ravel().tolist()))
        starts, ends = np.array(spans).T
        lattices.append(
            Lattice(len(window), ends, ends - starts, feature_ids, entities)
        )
    frequent = [
        name
        for name, i in vocab.items()
        if example_counts[i] >= MIN_EXAMPLES_PER_FEATURE
    ]
    parameters = [
        np.zeros((len(names) + 1, len(kinds) + 1)) for names in (frequent, kinds)
    ]
    model = SemiCrf(
        kinds, {name: row for row, name in enumerate(frequent, 1)}, *parameters
    )
    id_to_row = np.int32(model.rows(list(vocab)))
    lattices = [lat._replace(features=id_to_row[lat.features]) for lat in lattices]

    accumulators = [np.full_like(param, 0.1) for param in parameters]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in batched(rng.permutation(len(lattices)), EXAMPLES_PER_STEP):
            gradients = model.gradients([lattices[i] for i in batch])
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient += L2_PENALTY * param
                accumulator += gradient**2
                param -= LEARNING_RATE * gradient / np.sqrt(accumulator)
            model.weights[0] = 0
    return model

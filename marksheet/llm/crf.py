"""A linear-chain conditional random field (CRF) for BIO tagging (Lafferty et al., 2001).

Each token is represented by one feature id per feature template, all indexing a single weight table. Weights are
relative to the ``OUTSIDE`` tag, and every sequence is implicitly padded with an ``OUTSIDE`` token at both ends.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_FEATURE_SLOTS = 2**16

_NUM_TAGS = 3
_BATCH_SIZE = 48
_LEARNING_RATE = 0.25
_DECAY = 0.002


@dataclass(frozen=True)
class CRFModel:
    """CRF parameters: ``weights[feature_id]`` scores BEGIN and INSIDE; ``transitions[a, b]`` scores tag b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, feature_ids: Iterable[np.ndarray]) -> np.ndarray:
        """Compute each token's BEGIN and INSIDE emission scores by summing its feature weights across templates."""
        return sum(self.weights.take(ids, axis=0) for ids in feature_ids)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence using the Viterbi algorithm.

        A token whose emission scores are too low for any transition to offset is OUTSIDE on every optimal path.
        Such tokens split the chain into independent segments, which are decoded as a batch. Emission scores of
        negative infinity therefore act as sequence separators.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        is_candidate = (emissions[:, 0] >= -max_gain[BEGIN]) | (
            emissions[:, 1] >= -max_gain[INSIDE]
        )
        token_idx = np.flatnonzero(is_candidate)
        starts = np.flatnonzero(np.diff(token_idx, prepend=-2) > 1)
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tags[token_idx] = self._viterbi(
            _add_outside_tag_scores(emissions[token_idx]),
            starts,
            np.diff(starts, append=len(token_idx)),
        )
        return tags

    def _viterbi(
        self, scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Decode a batch of segments, sorted longest first so those active at each step form a prefix of the batch."""
        starts = starts[np.argsort(-lengths, kind="stable")]
        active_counts = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
        backpointers = np.zeros(scores.shape, np.int8)
        best_scores = self.transitions[OUTSIDE] + scores[starts]
        for step, count in enumerate(active_counts[1:], 1):
            path_scores = best_scores[:count, :, None] + self.transitions
            positions = starts[:count] + step
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[:count] = path_scores.max(axis=1) + scores[positions]
        tags = np.empty(len(scores), np.int8)
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            positions = starts[:count] + step
            tags[positions] = current_tags[:count]
            current_tags[:count] = backpointers[positions, current_tags[:count]]
        return tags


def train_crf(
    feature_ids: np.ndarray,
    tags: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    epochs: int,
    seed: int,
) -> CRFModel:
    """Train a CRF by maximizing conditional likelihood with AdaGrad. ``feature_ids`` has shape (templates, tokens)."""
    model = CRFModel(
        np.zeros((NUM_FEATURE_SLOTS, _NUM_TAGS - 1), np.float32),
        np.zeros((_NUM_TAGS, _NUM_TAGS)),
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    batches = [
        by_length[start : start + _BATCH_SIZE]
        for start in range(0, len(by_length), _BATCH_SIZE)
    ]
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for batch in map(batches.__getitem__, rng.permutation(len(batches))):
            mask = np.arange(lengths[batch].max())[:, None] < lengths[batch]
            token_idx = np.where(mask, starts[batch] + np.arange(len(mask))[:, None], 0)
            scores = _add_outside_tag_scores(
                np.where(
                    mask[:, :, None],
                    model.emissions(feature_ids[:, token_idx]),
                    -np.inf,
                )
            )
            tag_grad, transition_grad = _compute_gradients(
                scores, np.where(mask, tags[token_idx], OUTSIDE), model.transitions
            )

            active_ids, inverse = np.unique(
                feature_ids[:, token_idx[mask]], return_inverse=True
            )
            feature_grad = np.tile(tag_grad[mask], (len(feature_ids), 1))
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse.ravel(), feature_grad[:, tag])
                    for tag in (BEGIN, INSIDE)
                ]
            )
            _adagrad_update(model.weights, weight_accumulator, active_ids, weight_grad)
            _adagrad_update(
                model.transitions, transition_accumulator, slice(None), transition_grad
            )
    return model


def _add_outside_tag_scores(emissions: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((*emissions.shape[:-1], 1)), emissions], axis=-1)


def _adagrad_update(
    params: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    grad: np.ndarray,
) -> None:
    grad = grad + _DECAY * params[rows]
    accumulator[rows] += grad**2
    params[rows] -= _LEARNING_RATE * grad / np.sqrt(accumulator[rows])


def _compute_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag gradients and transition gradients (expected minus observed counts) by forward-backward.

    Arrays are time-major: indexed by step, then by sequence. Padding can only be tagged OUTSIDE, so it cancels out.
    """
    boundary = np.broadcast_to(np.eye(_NUM_TAGS)[OUTSIDE], (1, *scores.shape[1:]))
    observed = np.concatenate([boundary, np.eye(_NUM_TAGS)[tags], boundary])
    potentials = np.concatenate(
        [boundary, np.exp(scores - scores.max(axis=2, keepdims=True)), boundary]
    )
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    normalizers = np.ones((*potentials.shape[:2], 1))
    for step in range(1, len(potentials)):
        forward[step] *= forward[step - 1] @ exp_transitions
        normalizers[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= normalizers[step]
    potentials /= normalizers
    for step in range(len(potentials) - 1, 0, -1):
        backward[step - 1] = (potentials[step] * backward[step]) @ exp_transitions.T

    def count_transitions(from_tags: np.ndarray, to_tags: np.ndarray) -> np.ndarray:
        return from_tags[:-1].reshape(-1, _NUM_TAGS).T @ to_tags[1:].reshape(
            -1, _NUM_TAGS
        )

    return (forward * backward - observed)[1:-1], exp_transitions * count_transitions(
        forward, potentials * backward
    ) - count_transitions(observed, observed)

"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over hashed features."""

from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import sizes_to_offsets, group_sums, concat_ranges

_EPOCHS = 3
_BATCH_CHAINS = 32
_MIN_UPDATES = 60
_LEARNING_RATE = 0.1
_L2 = 0.01
_SWEEP_SPACING = 128
_ROUNDING_STEPS = 8


@dataclass(frozen=True)
class Features:
    """Sparse features, stored as flat feature IDs (``numbers``) and per-item offsets (``bounds``)."""

    numbers: np.ndarray
    bounds: np.ndarray

    def of(self, indices: np.ndarray) -> "Features":
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Features(
            self.numbers[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with an emission weight per (feature, label) and a transition weight per (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Features) -> np.ndarray:
        """Return each item's exponentiated label scores, scaled so that its maximum is 1."""
        scores = group_sums(
            self.weights.take(features.numbers, axis=0), features.bounds
        )
        # Clamp low scores so that products don't underflow to subnormal floats, which are very slow.
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def marginals(self, potentials: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal label probabilities at each position, conditioned on its entire chain."""
        alpha, beta = self._messages(potentials, offsets)
        return _normalize_rows(alpha * potentials * beta)

    def forward_backward(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`marginals` and the expected transition counts."""
        alpha, beta = self._messages(potentials, offsets)
        exp_transitions = np.exp(self.transitions)
        edge_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        left = (alpha * potentials)[edge_starts]
        right = (beta * potentials)[edge_starts + 1]
        totals = (left @ exp_transitions * right).sum(axis=1, keepdims=True)
        return (
            _normalize_rows(alpha * potentials * beta),
            (left / totals).T @ right * exp_transitions,
        )

    def _messages(
        self, potentials: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward messages into each position."""
        exp_transitions = np.exp(self.transitions)
        lengths = np.diff(offsets)
        reversed_beta = _compute_forward_messages(
            np.ascontiguousarray(potentials[::-1]), lengths[::-1], exp_transitions.T
        )
        return (
            _compute_forward_messages(potentials, lengths, exp_transitions),
            reversed_beta[::-1],
        )


def _compute_forward_messages(
    potentials: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position for chains of the given lengths.

    Sweeps run in parallel from evenly spaced positions, so each step is one matrix product and long chains
    need few steps. Each sweep continues into the next segment, overwriting its messages until they converge
    within rounding error. The result is equivalent to a single sequential pass over each chain.
    """
    chain_positions = concat_ranges(np.zeros_like(lengths), lengths)
    cursors = np.flatnonzero(chain_positions % _SWEEP_SPACING == 0)
    is_start = np.append(chain_positions == 0, True)
    uniform = np.full(len(exp_transitions), 1 / len(exp_transitions), potentials.dtype)
    tolerance = _ROUNDING_STEPS * np.finfo(potentials.dtype).eps

    messages = np.zeros_like(potentials)
    current = uniform
    while len(cursors):
        messages[cursors] = current
        current = _normalize_rows(
            (current * potentials.take(cursors, axis=0)) @ exp_transitions
        )
        cursors = cursors + 1
        relative_change = (
            np.abs(messages.take(cursors, axis=0, mode="clip") / current - 1) @ uniform
        )
        active = np.flatnonzero((relative_change > tolerance) & ~is_start[cursors])
        cursors = cursors[active]
        current = current.take(active, axis=0)
    return messages


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # For rows this short, a matrix product is several times faster than summing along the axis.
    return matrix / (matrix @ np.ones((matrix.shape[1], 1), matrix.dtype))


def fit_crf(
    features: Features,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    n_labels: int,
) -> LinearChainCRF:
    """Fit a CRF with AdaGrad, maximising the conditional likelihood of the labelled chains delimited by ``offsets``."""
    model = LinearChainCRF(
        np.zeros((n_features, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    n_chains = len(offsets) - 1
    rng = np.random.default_rng(0)
    for _ in range(max(_MIN_UPDATES, _EPOCHS * n_chains // _BATCH_CHAINS)):
        chains = rng.integers(n_chains, size=_BATCH_CHAINS)
        lengths = offsets[chains + 1] - offsets[chains]
        indices = concat_ranges(offsets[chains], lengths)
        batch = features.of(indices)
        errors, transition_grad = model.forward_backward(
            model.potentials(batch), sizes_to_offsets(lengths)
        )

        errors[np.arange(len(indices)), labels[indices]] -= 1
        feature_ids, inverse = np.unique(batch.numbers, return_inverse=True)
        label_grads = (
            np.bincount(inverse, np.repeat(column, np.diff(batch.bounds)))
            for column in errors.T
        )
        weight_grad = (
            np.column_stack(list(label_grads)) + _L2 * model.weights[feature_ids]
        )
        weight_sq_grads[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[feature_ids])
        )

        edge_starts = concat_ranges(offsets[chains], lengths - 1)
        np.subtract.at(
            transition_grad, (labels[edge_starts], labels[edge_starts + 1]), 1
        )
        transition_sq_grads += transition_grad**2
        model.transitions[:] -= (
            5 * _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads)
        )
    return model

"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are batched by concatenating them into one array, with ``offsets`` marking the start of each.
With binary labels, each forward or backward message is a scalar: the log-odds of label 1.
"""

from dataclasses import dataclass

import numpy as np

from inventmap.llm.learning import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    The emission score of label 1 is the dot product of ``weights`` and the output of
    :func:`add_neighbour_features`. ``transitions[a, b]`` is the score of label a followed by label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        scores = (add_neighbour_features(features, offsets) * self.weights).sum(axis=1)
        forward, backward = _forward_backward(scores, self.transitions, offsets)
        return sigmoid(forward + backward - scores)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        penalty: float = 0.1,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood of the labels, with an L2 ``penalty`` on all parameters."""
        design = add_neighbour_features(features, offsets)
        # Optimise on whitened features, which converges in several times fewer iterations.
        eigenvalues, eigenvectors = np.linalg.eigh(
            design.T @ design / max(len(design), 1)
        )
        whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + 1e-3)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = whitening @ params[4:]
            transitions = params[:4].reshape(2, 2)
            loss, score_grad, transition_grad = negative_log_likelihood(
                design @ weights, transitions, labels, offsets
            )
            loss += penalty / 2 * (weights @ weights + (transitions**2).sum())
            weight_grad = whitening.T @ (design.T @ score_grad + penalty * weights)
            return loss, np.concatenate(
                ((transition_grad + penalty * transitions).ravel(), weight_grad)
            )

        params = minimize(objective, np.zeros(4 + design.shape[1]), tolerance=1e-6)
        return cls(whitening @ params[4:], params[:4].reshape(2, 2))


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, each position's features, and deltas to the previous and next ones."""
    deltas = np.diff(features, axis=0, prepend=features[:1])
    deltas[~_has_predecessor(offsets)] = 0
    return np.column_stack(
        (np.ones(len(features)), features, -deltas, np.roll(deltas, -1, axis=0))
    )


def negative_log_likelihood(
    scores: np.ndarray, transitions: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for these labels and its gradients with respect to ``scores`` and ``transitions``."""
    forward, backward = _forward_backward(scores, transitions, offsets)
    non_first_idx = np.flatnonzero(_has_predecessor(offsets))
    last_idx = offsets[1:][np.diff(offsets) > 0] - 1
    log_normalizers = np.logaddexp(
        transitions[0, 0], forward[non_first_idx - 1] + transitions[1, 0]
    )
    log_partition = log_normalizers.sum() + np.logaddexp(0, forward[last_idx]).sum()

    pair_scores = np.outer([0, 0, 1, 1], forward[non_first_idx - 1]) + np.outer(
        [0, 1, 0, 1], backward[non_first_idx]
    )
    pair_scores += transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    observed = np.bincount(
        2 * labels[non_first_idx - 1] + labels[non_first_idx], minlength=4
    )
    loss = log_partition - scores @ labels - observed @ transitions.ravel()
    return (
        loss,
        sigmoid(forward + backward - scores) - labels,
        (expected - observed).reshape(2, 2),
    )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log-odds of label 1 at each position. Both include that position's score."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))

    def propagate(
        starts: np.ndarray, direction: int, transition_matrix: np.ndarray
    ) -> np.ndarray:
        messages = scores.copy()
        for step, num_active in enumerate(active_counts, start=1):
            positions = starts[:num_active] + direction * step
            previous = messages[positions - direction]
            log_score_1 = np.logaddexp(
                transition_matrix[0, 1], previous + transition_matrix[1, 1]
            )
            messages[positions] += log_score_1 - np.logaddexp(
                transition_matrix[0, 0], previous + transition_matrix[1, 0]
            )
        return messages

    return propagate(offsets[longest_first], 1, transitions), propagate(
        offsets[longest_first + 1] - 1, -1, transitions.T
    )

"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

TRAINING_STEPS = 200
LEARNING_RATE = 0.5

# L2 regularization strength. Penalizes the squared distance from the initial model's parameters.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: ``features @ weights`` is the content emission score; ``transitions[a, b]`` scores label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence delimited by ``offsets``, using the Viterbi algorithm."""
        emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [False] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                score_00 = best_0 + trans_00
                score_10 = best_1 + trans_10
                score_01 = best_0 + trans_01
                score_11 = best_1 + trans_11
                backpointers.append((score_10 >= score_00, score_11 >= score_01))
                best_0 = max(score_00, score_10)
                best_1 = max(score_01, score_11) + emission
            labels[end - 1] = best_1 >= best_0
            for line in range(end - 1, start, -1):
                labels[line - 1] = backpointers.pop()[labels[line]]
        return np.array(labels, bool)

    def fitted(self, features: np.ndarray, labels: np.ndarray) -> "ChainCrf":
        """Return a new model trained with AdaGrad to maximize conditional likelihood, regularized toward this one.

        ``features`` has shape (sequences, lines, features) and ``labels`` has shape (sequences, lines).
        """
        initial_params = np.append(self.weights, self.transitions)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed_counts = np.append(np.tensordot(labels, features), transition_counts)
        model = self
        params = initial_params
        squared_grad_sum = 1e-9
        for _ in range(TRAINING_STEPS):
            gradient = (
                observed_counts
                - model._expected_counts(features)
                - L2_PENALTY * (params - initial_params)
            )
            squared_grad_sum = squared_grad_sum + gradient**2
            params = params + LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            model = ChainCrf(params[:-4], params[-4:].reshape(2, 2))
        return model

    def _expected_counts(self, features: np.ndarray) -> np.ndarray:
        """Compute expected feature sums and transition counts with the forward-backward algorithm."""
        odds = np.exp(np.clip(features @ self.weights, -50, 50)).T
        node_potentials = np.stack([np.ones_like(odds), odds], 1)
        edge_potentials = np.exp(self.transitions)
        forward = node_potentials.copy()
        backward = np.ones_like(node_potentials)
        for line in range(1, len(node_potentials)):
            forward[line] = _normalize(
                edge_potentials.T @ forward[line - 1] * node_potentials[line]
            )
            backward[-line - 1] = _normalize(
                edge_potentials @ (backward[-line] * node_potentials[-line])
            )
        node_marginals = forward * backward
        edge_marginals = (
            forward[:-1, :, None]
            * edge_potentials[:, :, None]
            * (node_potentials * backward)[1:, None]
        )
        edge_marginals /= edge_marginals.sum((1, 2), keepdims=True)
        return np.append(
            np.tensordot((node_marginals[:, 1] / node_marginals.sum(1)).T, features),
            edge_marginals.sum((0, 3)),
        )


def _normalize(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(0)

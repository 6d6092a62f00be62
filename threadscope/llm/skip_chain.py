"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect mentions of the same entity at any distance. The resulting
graph has cycles, so both inference and training estimate marginals with loopy belief propagation. Arrays have one row
per label.
"""

from dataclasses import dataclass

import numpy as np

CHAIN, SKIP = 0, 1

_SWEEPS = 6
_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class TokenGraph:
    """Tokens from any number of texts, each with a row of feature ids and a bitmask of ``allowed`` labels.

    ``edges`` holds the endpoints of the chain edges and of the skip edges. Feature id 0 means no feature.
    """

    features: np.ndarray
    allowed: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChain:
    """A CRF with unary log-potentials per label and feature, and pairwise ones per edge type and label pair."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return _softmax(self._propagate(graph)[0])

    @classmethod
    def fit(
        cls,
        graph: TokenGraph,
        labels: np.ndarray,
        n_labels: int,
        n_steps: int = 80,
        penalty: float = 0.02,
    ) -> "SkipChain":
        """Fit the model by RMSProp-style gradient ascent on the L2-regularized log-likelihood.

        Pairwise weights are learned only for differing labels. Rewarding agreement would let a frequently repeated
        word be labeled as an entity without any evidence.
        """
        n_features = graph.features.max() + 1
        model = cls(
            np.zeros((n_labels, n_features), np.float32),
            np.zeros((2, n_labels, n_labels), np.float32),
        )
        targets = np.eye(n_labels, dtype=np.float32)[:, labels]
        parameters = (model.weights, model.couplings)
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(n_steps):
            for param, accumulator, grad in zip(
                parameters, accumulators, model._gradients(graph, targets)
            ):
                grad -= penalty * param
                accumulator[:] = 0.8 * accumulator + grad**2
                param += grad / np.sqrt(accumulator)
        return model

    def _gradients(
        self, graph: TokenGraph, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and couplings: observed minus expected counts."""
        beliefs, cavities = self._propagate(graph)
        residuals = (targets - _softmax(beliefs)).repeat(
            graph.features.shape[1], axis=1
        )
        weight_grads = _sum_by(graph.features.ravel(), residuals, self.weights.shape[1])
        weight_grads[:, 0] = 0
        coupling_grads = []
        for (src, dst), cavity, potential in zip(
            graph.edges, cavities, np.exp(self.couplings)
        ):
            left, right = np.hsplit(cavity, 2)
            expected = potential * (
                (left / (left * (potential @ right)).sum(axis=0)) @ right.T
            )
            coupling_grads.append(targets[:, src] @ targets[:, dst].T - expected)
        return weight_grads, np.array(coupling_grads) * (1 - np.eye(len(targets)))

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run loopy belief propagation and return the log-beliefs per token and cavity beliefs per edge endpoint.

        A cavity belief excludes the message received along that edge.
        """
        n_labels = len(self.weights)
        n_tokens = len(graph.allowed)
        evidence = np.float32(_FORBIDDEN_SCORE) * (
            ~graph.allowed >> np.arange(n_labels, dtype=np.uint8)[:, None] & 1
        )
        for features in graph.features.T:
            evidence += self.weights.take(features, axis=1)

        # Each edge appears once per endpoint, paired with that endpoint's incoming message.
        endpoints = [edges.ravel() for edges in graph.edges]
        incoming = [
            np.zeros((n_labels, len(tokens)), np.float32) for tokens in endpoints
        ]
        beliefs, cavities = evidence, list(incoming)
        # Update skip edges first, so later mentions get the first mention's evidence before sending chain messages.
        for edge_type in [SKIP, CHAIN] * _SWEEPS + [SKIP]:
            cavities[edge_type] = _softmax(
                beliefs.take(endpoints[edge_type], axis=1) - incoming[edge_type]
            )
            potential, (left, right) = np.exp(self.couplings[edge_type]), np.hsplit(
                cavities[edge_type], 2
            )
            messages = np.log(np.hstack([potential @ right, potential.T @ left]))
            beliefs += _sum_by(
                endpoints[edge_type], messages - incoming[edge_type], n_tokens
            )
            incoming[edge_type] = messages
        return beliefs, cavities


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return exp_scores / exp_scores.sum(axis=0)


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, n_groups) for row in values], np.float32)

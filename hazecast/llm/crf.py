"""A conditional random field with pairwise factors, using loopy belief propagation for inference.

With factors between neighbouring tokens and between distant similar ones, this is the skip-chain
model of Sutton and McCallum, "Collective Segmentation and Labeling of Distant Entities" (2004).
Arrays have the label as their first axis.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hazecast.models.adam import Adam

_BP_ITERATIONS = 6
# Clamp log weights to avoid subnormal floats, which are slow and do not affect the result.
_MIN_LOG_VALUE = -40


@dataclass(frozen=True)
class Graph:
    """Node features and edges of a CRF.

    ``features`` has shape (templates, nodes), with -1 for a missing feature. ``edges`` holds one
    (2, n) array per edge type.
    """

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class Potentials:
    """Log potentials of a CRF.

    ``unary`` has shape (labels, features + 1), with the last column for missing features.
    ``pairwise`` holds one shared matrix per edge type.
    """

    unary: np.ndarray
    pairwise: np.ndarray


class Beliefs:
    """Approximate marginals after a fixed number of parallel sum-product iterations.

    The count is fixed so that a document's labels never depend on other documents in its batch.
    """

    def __init__(self, graph: Graph, potentials: Potentials) -> None:
        unary_scores = sum(
            potentials.unary.take(template, axis=1) for template in graph.features
        )
        self._factors = np.exp(potentials.pairwise)
        self._edges = graph.edges
        self._logs = unary_scores
        # For each edge type, the log messages to the source nodes and to the target nodes.
        self._messages = [[0.0, 0.0] for _ in graph.edges]
        for _ in range(_BP_ITERATIONS):
            log_beliefs = unary_scores.copy()
            for edge_type, factor in enumerate(self._factors):
                src_cavity, dst_cavity = self._cavities(edge_type)
                for endpoint, message in enumerate(
                    (factor @ dst_cavity, factor.T @ src_cavity)
                ):
                    self._messages[edge_type][endpoint] = log_message = np.log(message)
                    for belief_row, message_row in zip(log_beliefs, log_message):
                        np.add.at(
                            belief_row, self._edges[edge_type][endpoint], message_row
                        )
            self._logs = log_beliefs

    def of_nodes(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        weights = _scaled_exp(self._logs)
        return weights / weights.sum(axis=0)

    def expected_pairs(self, edge_type: int) -> np.ndarray:
        """Return the expected count of each label pair over edges of the given type."""
        (src_cavity, dst_cavity), factor = (
            self._cavities(edge_type),
            self._factors[edge_type],
        )
        return factor * (
            src_cavity / (src_cavity * (factor @ dst_cavity)).sum(axis=0) @ dst_cavity.T
        )

    def _cavities(self, edge_type: int) -> list[np.ndarray]:
        """Return each endpoint's unnormalized belief, excluding the edge's own message."""
        return [
            _scaled_exp(self._logs.take(nodes, axis=1) - log_message)
            for nodes, log_message in zip(
                self._edges[edge_type], self._messages[edge_type]
            )
        ]


def fit_potentials(
    graph: Graph,
    targets: np.ndarray,
    num_features: int,
    steps: int = 60,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.03,
) -> Potentials:
    """Maximize the L2-regularized likelihood of one-hot ``targets`` using approximate marginals.

    Only off-diagonal pairwise weights are learned. Rewarding agreement on a label would bias any
    token towards that label just because the token is repeated.
    """
    num_labels = len(targets)
    unary = np.zeros((num_labels, num_features + 1), np.float32)
    pairwise = np.zeros((len(graph.edges), num_labels, num_labels), np.float32)
    potentials = Potentials(unary, pairwise)
    observed_pairs = np.stack(
        [targets[:, src] @ targets[:, dst].T for src, dst in graph.edges]
    )
    has_feature = graph.features >= 0
    feature_ids = graph.features[has_feature]
    nodes = np.nonzero(has_feature)[1]
    unary_optimizer = Adam(unary, learning_rate)
    pairwise_optimizer = Adam(pairwise, learning_rate)
    for _ in range(steps):
        beliefs = Beliefs(graph, potentials)
        errors = beliefs.of_nodes() - targets
        d_unary = np.stack(
            [np.bincount(feature_ids, row[nodes], num_features + 1) for row in errors]
        )
        expected_pairs = np.stack(
            [beliefs.expected_pairs(edge_type) for edge_type in range(len(pairwise))]
        )
        unary_optimizer.step(d_unary + l2_penalty * unary)
        pairwise_optimizer.step(
            (expected_pairs - observed_pairs + l2_penalty * pairwise)
            * (1 - np.eye(num_labels))
        )
    return potentials


def _scaled_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_values - log_values.max(axis=0), _MIN_LOG_VALUE))

"""Conditional random field (CRF) with inference by loopy sum-product belief propagation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PASSES = 6

_LEARNING_RATE = 1.5
_PENALTY = 0.02


class Graph(NamedTuple):
    """CRF input: one row of feature indices per template, and edge endpoints per edge type."""

    features: np.ndarray
    edges: Sequence[tuple[np.ndarray, np.ndarray]]


class Field(NamedTuple):
    """CRF log potentials: ``unary[label, feature]``, and ``pairwise[edge_type]`` for unequal labels.

    All edges of a type share one pairwise potential. It is symmetric across labels, so a node's
    degree does not bias it towards any label.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Graph, np.ndarray]],
        lower: "Field",
        upper: "Field",
        epochs: int,
    ) -> "Field":
        """Maximise the likelihood of labelled graphs with AdaGrad, using approximate marginals.

        Each weight is clipped to its bounds in ``lower`` and ``upper``.
        """
        field = cls(*(np.zeros(bounds.shape, np.float32) for bounds in lower))
        squared_gradients = [np.ones_like(weights) for weights in field]
        for graph, labels in list(batches) * epochs:
            gradients = field.gradients(graph, labels)
            for weights, gradient, accumulator, *bounds in zip(
                field, gradients, squared_gradients, lower, upper
            ):
                accumulator += np.square(gradient)
                rate = _LEARNING_RATE / np.sqrt(accumulator)
                updated = weights - rate * gradient
                # The L1 penalty keeps the weights of rare features at zero.
                thresholded = np.sign(updated) * np.maximum(
                    np.abs(updated) - rate * _PENALTY, 0
                )
                weights[:] = thresholded.clip(*bounds)
        return field

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (rows) at each node (columns)."""
        return self._propagate(graph)[0]

    def gradients(
        self, graph: Graph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed counts of features and of label disagreements."""
        marginals, cavities = self._propagate(graph)
        one_hot = np.eye(len(self.unary))[:, labels]
        features = graph.features.ravel()
        n_buckets = self.unary.shape[1]
        errors = np.tile(marginals - one_hot, len(graph.features))
        pairwise = []
        for potential, (a, b), (cavity_a, cavity_b) in zip(
            self._potentials(), graph.edges, cavities
        ):
            agreement = (cavity_a * cavity_b).sum(axis=0) / (
                cavity_a * (potential @ cavity_b)
            ).sum(axis=0)
            pairwise.append(np.sum((labels[a] == labels[b]) - agreement))
        return np.array(
            [np.bincount(features, row, n_buckets) for row in errors]
        ), np.array(pairwise)

    def _potentials(self) -> np.ndarray:
        off_diagonal = 1 - np.eye(len(self.unary), dtype=np.float32)
        return np.exp(np.multiply.outer(self.pairwise, off_diagonal))

    def _propagate(
        self, graph: Graph
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the node marginals and the cavity distributions at both endpoints of each edge.

        A cavity distribution is a node's belief excluding the message from that edge. The number of
        passes is fixed, so a text's result does not depend on its batch.
        """
        beliefs = sum(self.unary.take(row, axis=1) for row in graph.features)
        n_labels, n_nodes = beliefs.shape
        messages = [np.zeros((2, n_labels, len(a)), np.float32) for a, _ in graph.edges]

        def compute_cavities(
            endpoints: tuple[np.ndarray, np.ndarray], incoming: np.ndarray
        ) -> tuple:
            return tuple(
                _softmax(beliefs.take(nodes, axis=1) - msg)
                for nodes, msg in zip(endpoints, incoming)
            )

        for _ in range(PASSES):
            for potential, endpoints, incoming in zip(
                self._potentials(), graph.edges, messages
            ):
                cavity_a, cavity_b = compute_cavities(endpoints, incoming)
                for nodes, old_msg, new_msg in zip(
                    endpoints, incoming, (potential @ cavity_b, potential @ cavity_a)
                ):
                    # Messages are log odds relative to label 0, so its belief is never updated.
                    new_msg = np.log(new_msg[1:] / new_msg[0])
                    for belief, delta in zip(beliefs[1:], new_msg - old_msg[1:]):
                        belief += np.bincount(nodes, delta, n_nodes)
                    old_msg[1:] = new_msg
        return _softmax(beliefs), list(map(compute_cavities, graph.edges, messages))


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)

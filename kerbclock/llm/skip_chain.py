"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Each token has a label. Chain edges connect adjacent tokens, and skip edges connect distant, similar
tokens. All edges of a type share one table of potentials. Skip edges create cycles, so both
training and inference compute marginals by loopy belief propagation. Label 0 means "no entity".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_SLOTS = 1 << 18
_TOLERANCE = 0.01
_UNDAMPED_SWEEPS = 10


class Graph(NamedTuple):
    """Token graph for a batch of documents. Edges never cross document boundaries."""

    features: (
        np.ndarray
    )  # shape (n_templates, n_tokens), with values below FEATURE_SLOTS
    neighbours: (
        np.ndarray
    )  # rows: next, previous, next similar, previous similar; -1 for none


def path_neighbours(
    n_tokens: int, earlier: np.ndarray, later: np.ndarray
) -> np.ndarray:
    """Build a next/previous pair of ``Graph.neighbours`` rows from edges that form paths."""
    neighbours = np.full((2, n_tokens), -1)
    neighbours[0, earlier], neighbours[1, later] = later, earlier
    return neighbours


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones(rows.shape[1], rows.dtype))[:, None]


@dataclass
class SkipChainCrf:
    """Log-potentials: ``emission[feature, label]`` and ``edges[chain or skip, earlier, later]``."""

    emission: np.ndarray
    edges: np.ndarray

    @classmethod
    def untrained(cls, n_labels: int, agreement: float = 4.0) -> "SkipChainCrf":
        """Create a CRF whose only prior is that similar tokens have the same label."""
        edges = np.stack([np.zeros((n_labels, n_labels)), agreement * np.eye(n_labels)])
        return cls(
            np.zeros((FEATURE_SLOTS, n_labels), np.float32), edges.astype(np.float32)
        )

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's marginals and its incoming messages in all four directions.

        A token resends only after an incoming message changes, so plain text converges within a few
        sweeps and the work concentrates around entities. Oscillating messages are increasingly
        damped until they converge. A document's result is independent of the others in the graph.
        """
        scores = sum(self.emission.take(row, axis=0) for row in graph.features)
        beliefs = _normalise_rows(np.exp((scores - scores[:, :1]).clip(-30, 30)))
        chain, skip = np.exp(self.edges)
        messages = np.full((4, *beliefs.shape), 1 / beliefs.shape[1], np.float32)
        ones = np.ones(beliefs.shape[1], np.float32)
        update_counts = np.zeros(len(beliefs), np.float32)
        active = np.arange(len(beliefs))
        while len(active):
            is_updated = np.zeros(len(beliefs), bool)
            for direction, potentials in enumerate((chain, chain.T, skip, skip.T)):
                senders = active[graph.neighbours[direction, active] >= 0]
                receivers = graph.neighbours[direction, senders]
                cavity = beliefs.take(senders, axis=0) / messages[direction ^ 1].take(
                    senders, axis=0
                )
                delta = _normalise_rows(cavity @ potentials) / messages[direction].take(
                    receivers, axis=0
                )
                delta = np.log(delta)
                delta /= (
                    np.maximum(update_counts[receivers] - _UNDAMPED_SWEEPS, 1)[:, None]
                    ** 2
                )
                changed = np.flatnonzero(abs(delta) @ ones > _TOLERANCE * len(ones))
                receivers = receivers[changed]
                factor = np.exp(delta.take(changed, axis=0))
                messages[direction, receivers] = (
                    messages[direction].take(receivers, axis=0) * factor
                )
                beliefs[receivers] = _normalise_rows(
                    beliefs.take(receivers, axis=0) * factor
                )
                is_updated[receivers] = True
            active = np.flatnonzero(is_updated)
            update_counts[active] += 1
        return beliefs, messages

    def marginals(self, graph: Graph) -> np.ndarray:
        return self._propagate(graph)[0]

    def _gradient(self, graph: Graph, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the active feature ids, their emission gradient and the edge gradient.

        Each gradient is the observed counts minus the expected counts.
        """
        beliefs, messages = self._propagate(graph)
        observed = np.eye(beliefs.shape[1], dtype=np.float32)[labels]
        feature_ids, inverse = np.unique(graph.features.ravel(), return_inverse=True)
        errors = np.tile((observed - beliefs).T, len(graph.features))
        emission_grad = np.stack(
            [np.bincount(inverse, error, len(feature_ids)) for error in errors], axis=1
        )
        edge_grad = np.zeros_like(self.edges)
        for kind, potentials in enumerate(np.exp(self.edges)):
            earlier = np.flatnonzero(graph.neighbours[2 * kind] >= 0)
            later = graph.neighbours[2 * kind, earlier]
            left = beliefs[earlier] / messages[2 * kind + 1, earlier]
            right = beliefs[later] / messages[2 * kind, later]
            left /= ((left @ potentials) * right).sum(axis=1, keepdims=True)
            edge_grad[kind] = (
                observed[earlier].T @ observed[later] - (left.T @ right) * potentials
            )
        return feature_ids, emission_grad, edge_grad

    def fit(
        self,
        batches: Sequence[tuple[Graph, np.ndarray]],
        epochs: int,
        learning_rate: float = 0.5,
    ) -> None:
        """Maximise the likelihood of the labels with AdaGrad, one graph per step.

        Features and label pairs absent from the training data keep their initial potentials.
        """
        emission_sq_sum = np.ones_like(self.emission)
        edge_sq_sum = np.ones_like(self.edges)
        for graph, labels in list(batches) * epochs:
            feature_ids, emission_grad, edge_grad = self._gradient(graph, labels)
            emission_sq_sum[feature_ids] += emission_grad**2
            edge_sq_sum += edge_grad**2
            self.emission[feature_ids] += (
                learning_rate * emission_grad / np.sqrt(emission_sq_sum[feature_ids])
            )
            self.edges += learning_rate * edge_grad / np.sqrt(edge_sq_sum)

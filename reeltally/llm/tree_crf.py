"""A tree-structured conditional random field (CRF) with binary node states.

Each node has a potential over its own state and its parent's, which is log-linear in the node's
features. Sum-product message passing computes exact marginals in one upward and one downward pass.
Both passes are vectorized by level across all trees in a forest. Each root has a virtual parent
fixed in state 1.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

TRAINING_STEPS = 120
LEARNING_RATE = 0.2
REGULARIZATION = 0.3


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent index (-1 for a root), depth and kind.

    A node's kind is its row index into ``features``. Nodes with identical feature ids share a row,
    which is stored and scored once.
    """

    parents: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depths), np.cumsum(np.bincount(self.depths))[:-1]
        )


def edge_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probabilities, indexed by ``[node, parent_state, node_state]``.

    ``weights`` holds a 2x2 table of log-potentials for each feature.
    """
    tables = weights[forest.features].sum(axis=1)[forest.kinds]
    # The extra last row represents the virtual parent of the roots.
    child_messages = np.zeros((len(tables) + 1, 2))
    for nodes in reversed(forest.levels):
        scores = tables[nodes] + child_messages[nodes, None, :]
        message = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
        np.add.at(child_messages, forest.parents[nodes], message)
        tables[nodes] = np.exp(scores - message[:, :, None])

    beliefs = np.tile([0.0, 1.0], (len(tables) + 1, 1))
    for nodes in forest.levels:
        tables[nodes] *= beliefs[forest.parents[nodes], :, None]
        beliefs[nodes] = tables[nodes].sum(axis=1)
    return tables


def fit_weights(forest: Forest, states: np.ndarray, num_features: int) -> np.ndarray:
    """Fit weights with Adam to maximize the L2-regularized log-likelihood of the node states.

    The log-likelihood gradient is the observed minus the expected count of each feature and state
    pair. The objective is concave.
    """
    observed = np.zeros((len(states), 2, 2))
    observed[np.arange(len(states)), np.append(states, 1)[forest.parents], states] = 1
    weights, first_moment, second_moment = np.zeros((3, num_features, 2, 2))
    for step in range(1, TRAINING_STEPS + 1):
        residuals = observed - edge_marginals(forest, weights)
        kind_sums = _sum_by_group(residuals, forest.kinds, len(forest.features))
        gradient = sum(
            _sum_by_group(kind_sums, column, num_features)
            for column in forest.features.T
        )
        gradient -= REGULARIZATION * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
        weights += learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sum_by_group(
    tables: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    flat_indices = group_ids[:, None] * 4 + np.arange(4)
    return np.bincount(flat_indices.ravel(), tables.ravel(), 4 * num_groups).reshape(
        -1, 2, 2
    )

"""Random forests for one site pair, trained from class histograms that can be summed across tasks.

MLlib runs several cluster-wide jobs per forest, which is too expensive to repeat for every site.
This module follows its defaults (Gini impurity, 32 quantile bins, Poisson bootstrap,
sqrt(n_features) candidates per node) and trains all trees together, level by level, with vectorized
operations. Bootstrap weights are derived from row ids, so the trees do not depend on partitioning.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

BINS = 32
# Multiplying by this matrix gives the cumulative sum over bins, several times faster than cumsum.
_RUNNING_SUM = np.triu(np.ones((BINS, BINS), np.float32))
# Inverse CDF lookup table for Poisson(1), indexed by a 12-bit random value.
_POISSON = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(9)]),
    (np.arange(4096) + 0.5) / 4096,
).astype(np.uint8)


class ForestShape(NamedTuple):
    """Dimensions of the forests: ``num_trees`` trees for each of ``n_targets`` labels."""

    n_features: int
    n_targets: int
    n_classes: int
    num_trees: int
    max_depth: int
    seed: int

    def n_nodes(self, level: int) -> int:
        """Return a level's node count across all trees. Node k has children 2k and 2k + 1."""
        return self.n_targets * self.num_trees << level

    def candidates(self, level: int) -> np.ndarray:
        """Return the candidate split features for a level, indexed by (candidate, node)."""
        rng = np.random.default_rng([self.seed, level])
        shuffled = rng.random((self.n_nodes(level), self.n_features)).argsort(axis=1)
        return shuffled.T[: math.ceil(math.sqrt(self.n_features))]

    def count_axes(self, level: int) -> tuple[int, ...]:
        """Return the histogram shape: (candidate, class, node, bin), or (class, node) at leaves."""
        class_node_shape = (self.n_classes, self.n_nodes(level))
        n_candidates = math.ceil(math.sqrt(self.n_features))
        return (
            class_node_shape
            if level == self.max_depth
            else (n_candidates, *class_node_shape, BINS)
        )


def compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return each feature's interior quantile bin edges, concatenated into a flat array."""
    return np.quantile(values, np.arange(1, BINS) / BINS, axis=0).T.ravel()


def _bootstrap_weights(row_seeds: np.ndarray, n_trees: int) -> np.ndarray:
    """Derive bootstrap weights, indexed by (tree, row), from each row's random 64-bit seed."""
    multipliers = (
        np.random.default_rng(0).integers(0, 1 << 64, (n_trees, 1), np.uint64) | 1
    )
    return _POISSON[multipliers * row_seeds.astype(np.uint64) >> 52]


class BinnedRows:
    """Some or all of a pair's rows, with their binned features and current node in each tree."""

    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        row_seeds: np.ndarray,
        cuts: np.ndarray,
        shape: ForestShape,
    ):
        """Bin ``values``. Training rows come first, aligned with ``labels`` and ``row_seeds``."""
        self._shape, self._level = shape, 0
        edges = cuts.reshape(shape.n_features, -1)
        self._bins = np.stack(
            list(map(np.searchsorted, edges, values.T)), axis=1
        ).ravel()
        self._row_start = np.arange(len(values)) * shape.n_features
        # _node[t, r] is the current node of row r in tree t.
        self._node = np.repeat(
            np.arange(shape.n_nodes(0))[:, None], len(values), axis=1
        )

        weights = _bootstrap_weights(row_seeds, shape.n_nodes(0))
        tree, row = np.nonzero(weights)
        self._entry, self._entry_start = tree * len(values) + row, self._row_start[row]
        self._label = labels[row, tree // shape.num_trees]
        self._weight = weights[tree, row] * 1.0

    def counts(self) -> np.ndarray:
        """Return this level's weighted training counts, flattened over ``ForestShape.count_axes``."""
        histogram_shape = self._shape.count_axes(self._level)
        node = self._node.take(self._entry)
        offsets = self._label * self._shape.n_nodes(self._level) + node
        if self._level == self._shape.max_depth:
            return np.bincount(offsets, self._weight, math.prod(histogram_shape))
        offsets *= BINS
        histograms = []
        for candidate in self._shape.candidates(self._level):
            indices = offsets + self._bins.take(
                self._entry_start + candidate.take(node)
            )
            histograms.append(
                np.bincount(indices, self._weight, math.prod(histogram_shape[1:]))
            )
        return np.concatenate(histograms)

    def descend(self, splits: np.ndarray) -> None:
        """Route every row to its child node using the result of ``find_best_splits``."""
        feature, split_bin = np.divmod(splits, BINS)
        bins = self._bins.take(self._row_start + feature.take(self._node))
        self._node = 2 * self._node + (bins > split_bin.take(self._node))
        self._level += 1

    def predict(self, leaf_counts: np.ndarray) -> np.ndarray:
        """Return the most probable class by (target, row). All rows must have reached a leaf."""
        class_counts = leaf_counts.reshape(self._shape.n_classes, -1)
        leaf_probs = class_counts / np.maximum(class_counts.sum(axis=0), 1)
        node = self._node.reshape(self._shape.n_targets, self._shape.num_trees, -1)
        return np.argmax([probs.take(node).sum(axis=1) for probs in leaf_probs], axis=0)


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return row count * (1 - Gini impurity) from counts by (candidate, class, node, bin)."""
    return np.einsum("fcnb,fcnb->fnb", counts, counts) / np.maximum(
        counts.sum(axis=1), 1
    )


def find_best_splits(counts: np.ndarray, level: int, shape: ForestShape) -> np.ndarray:
    """Return each node's best split, encoded as ``feature * BINS`` plus the last bin on the left.

    ``counts`` must cover all rows. If no candidate has positive gain, the node routes all rows left.
    """
    left = counts.astype(np.float32).reshape(shape.count_axes(level)) @ _RUNNING_SUM
    total = left[..., -1:]
    gains = np.hstack(
        _weighted_purity(left)
        + _weighted_purity(total - left)
        - _weighted_purity(total)
    )
    candidate, split_bin = np.divmod(gains.argmax(axis=1), BINS)
    feature = shape.candidates(level)[candidate, np.arange(len(candidate))]
    return np.where(gains.max(axis=1) > 0, feature * BINS + split_bin, BINS - 1)

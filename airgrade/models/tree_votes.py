"""Per-task batch scoring: route all rows through the forest, one tree at a time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from airgrade.models.tree_levels import descend, route_top_levels


class ForestArrays(NamedTuple):
    """Array representation of a forest over binned features.

    Continuous features have ``thresholds``; categorical ones have a cardinality in ``categories``.
    ``masks`` encodes the top levels of all trees. For each tree, ``routes`` holds the routing
    tables of the remaining levels and ``shares`` holds the leaf class probabilities.
    """

    thresholds: Sequence[np.ndarray]
    categories: Sequence[int]
    masks: np.ndarray
    routes: Sequence[Sequence[tuple]]
    shares: Sequence[np.ndarray]

    def votes(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the trees' leaf probabilities by (row, class), matching MLlib's summation order."""
        n_bins = self.masks.shape[1]
        bins = np.empty((len(columns[0]), len(columns)), np.min_scalar_type(n_bins))
        features = zip(bins.T, columns, self.thresholds, self.categories, strict=True)
        for feature_bins, values, thresholds, n_categories in features:
            if np.isnan(values).any():
                raise ValueError("A feature is null or NaN.")
            if n_categories:
                feature_bins[:] = np.where(
                    np.isin(values, range(n_categories)), values, n_categories
                )
            else:
                feature_bins[:] = thresholds.searchsorted(values)

        row_offsets = np.arange(0, bins.size, len(columns))
        votes, prob_buffer = np.zeros((2, len(bins), self.shares[0].shape[1]))
        node, index_buffer = np.empty((2, len(bins)), np.intp)
        for top_nodes, routes, leaf_probs in zip(
            route_top_levels(bins, self.masks), self.routes, self.shares
        ):
            node[:] = top_nodes
            descend(bins, row_offsets, node, routes, n_bins, index_buffer)
            votes += leaf_probs.take(node, axis=0, mode="wrap", out=prob_buffer)
        return votes

"""Tests for per-level decision tree histograms on synthetic binned data."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from airgrade.models import tree_levels
from airgrade.models.tree_levels import BootstrapBlock, ForestConfig

RECIPE = ForestConfig(
    2, 9, n_bins=8, n_classes=3, categories=(0,) * 4, bootstrap=True, seed=1
)


def make_random_block(n_cells, mean_draws):
    rng = np.random.default_rng(n_cells)
    return BootstrapBlock(
        rng.integers(
            RECIPE.n_bins, size=(n_cells, len(RECIPE.categories)), dtype=np.uint8
        ),
        rng.integers(RECIPE.n_classes, size=n_cells, dtype=np.uint8),
        rng.poisson(mean_draws, (RECIPE.num_trees, n_cells)).astype(np.uint16),
    )


def brute_force_counts(blocks, levels):
    candidates = RECIPE.candidates(0, levels)
    routes = [level.routes() for level in levels]
    counts = np.zeros((*candidates.shape, RECIPE.n_classes, RECIPE.n_bins), int)
    for block in blocks:
        for bins, label, weight in zip(
            block.bins.tolist(), block.labels, block.drawn[0]
        ):
            node = 0
            for feature, child in routes:
                node = int(child[node * RECIPE.n_bins + bins[feature[node]]])
            if node < candidates.shape[1]:
                for candidate_index, feature in enumerate(candidates[:, node]):
                    counts[candidate_index, node, label, bins[feature]] += weight
    return counts


@pytest.mark.parametrize("mean_draws", [1, 300])
def test_histograms_skip_unsampled_cells_and_apply_bootstrap_weights(
    monkeypatch, mean_draws
):
    descend_spy = Mock(wraps=tree_levels.descend)
    monkeypatch.setattr(tree_levels, "descend", descend_spy)
    blocks = [
        make_random_block(900, mean_draws),
        make_random_block(20, 0),
        make_random_block(300, 1),
    ]
    n_sampled = sum(np.count_nonzero(block.drawn[0]) for block in blocks)
    levels = []
    for _ in range(RECIPE.max_depth):
        descend_spy.reset_mock()
        masks = tree_levels.build_top_level_masks(
            [levels], len(RECIPE.categories), RECIPE.n_bins
        )
        top_routes = [
            tree_levels.route_top_levels(block.bins, masks)[0] for block in blocks
        ]
        counts = tree_levels.compute_level_histograms(
            blocks, top_routes, 0, levels, RECIPE
        )
        assert np.array_equal(counts, brute_force_counts(blocks, levels))
        assert (
            sum(len(call.args[2]) for call in descend_spy.call_args_list) == n_sampled
        )
        levels.append(tree_levels.split_level(counts, 0, levels, RECIPE))

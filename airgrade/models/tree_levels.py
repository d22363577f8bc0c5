"""Per-task routines for level-wise tree training: build class histograms and select splits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np

# Cells per block, chosen so that a block's arrays fit in the CPU cache.
BLOCK_CELLS = 32_768
_MASKS_AT_ONCE = 16_384
# This depth yields at most 64 nodes, one per bit of a 64-bit mask.
TOP_LEVELS = 6
# Cells with up to this many rows are sampled from a lookup table of equally likely slots.
_TABLED_ROWS = 100
_SLOTS = 4096
_UNDECIDED = 255


class ForestConfig(NamedTuple):
    """Training parameters. ``categories`` holds each feature's cardinality, or 0 if continuous."""

    num_trees: int
    max_depth: int
    n_bins: int
    n_classes: int
    categories: tuple[int, ...]
    bootstrap: bool
    seed: int

    def candidates(self, tree: int, levels: Sequence[TreeLevel]) -> np.ndarray:
        """Return candidate split features below ``levels``, indexed by (candidate, open node)."""
        n_features = len(self.categories)
        n_open = levels[-1].is_open.sum() if levels else 1
        rng = np.random.default_rng([self.seed, 0, tree, len(levels)])
        shuffled = rng.random((n_features, n_open)).argsort(axis=0)
        return (
            shuffled
            if self.num_trees == 1
            else shuffled[: math.ceil(math.sqrt(n_features))]
        )


class BootstrapBlock(NamedTuple):
    """A block of cells: feature ``bins``, ``labels`` and per-tree bootstrap weights (``drawn``)."""

    bins: np.ndarray
    labels: np.ndarray
    drawn: np.ndarray


class TreeLevel(NamedTuple):
    """The nodes of one tree at one depth. A node with zero ``gain`` is a leaf.

    ``goes_right`` is indexed by (node, bin). ``counts`` holds the class counts of the left and right
    children, and ``is_open`` marks the children that form the next level, in the same order.
    """

    feature: np.ndarray
    gain: np.ndarray
    goes_right: np.ndarray
    counts: np.ndarray
    is_open: np.ndarray

    def routes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's feature and child per bin. All leaves map to a final sentinel node."""
        n_open = self.is_open.sum()
        children = np.where(
            self.is_open, self.is_open.cumsum().reshape(-1, 2) - 1, n_open
        )
        by_bin = np.where(self.goes_right, children[:, 1:], children[:, :1])
        child_lookup = np.append(by_bin, [n_open] * by_bin.shape[1]).astype(
            np.min_scalar_type(n_open)
        )
        return np.append(self.feature, 0).astype(np.intp), child_lookup


def _build_poisson_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the Poisson CDFs, each offset by its mean, and a slot-to-sample lookup table."""
    means = np.arange(_TABLED_ROWS + 1)[:, None]
    pmf = np.hstack([np.exp(-means), means / np.arange(1, _UNDECIDED)]).cumprod(axis=1)
    offset_cdf = (means + pmf.cumsum(axis=1).clip(max=1)).ravel()
    cdf_indices = offset_cdf.searchsorted(
        np.arange(len(means) * _SLOTS + 1) / _SLOTS, "right"
    )
    sample_lookup = np.where(
        np.diff(cdf_indices), _UNDECIDED, cdf_indices[:-1] % _UNDECIDED
    )
    return offset_cdf, sample_lookup.astype(np.uint8)


def _sample_poisson(
    rng: np.random.Generator, means: np.ndarray, n_trees: int, tables: tuple
) -> np.ndarray:
    """Draw a Poisson sample per tree and integer mean. A second draw resolves ambiguous slots."""
    (offset_cdf, sample_lookup), is_large = tables, means > _TABLED_ROWS
    large_samples = rng.poisson(means[is_large], (n_trees, is_large.sum()))
    samples = np.empty(
        (n_trees, len(means)), np.min_scalar_type(large_samples.max(initial=0))
    )
    slot_offsets = np.where(is_large, 0, means) * _SLOTS
    for tree_samples in samples:
        slots = slot_offsets + rng.integers(_SLOTS, size=len(means), dtype=np.uint16)
        tree_samples[:] = sample_lookup.take(slots)
        ambiguous = np.flatnonzero(tree_samples == _UNDECIDED)
        refined_draws = (slots[ambiguous] + rng.random(len(ambiguous))) / _SLOTS
        tree_samples[ambiguous] = (
            offset_cdf.searchsorted(refined_draws, "right") % _UNDECIDED
        )
    samples[:, is_large] = large_samples
    return samples


def bootstrap_blocks(
    cells: np.ndarray, row_counts: np.ndarray, part: int, recipe: ForestConfig
) -> Iterator[BootstrapBlock]:
    """Bootstrap ``cells``: combinations of bins and label with frequencies ``row_counts``.

    Each tree samples a row Poisson(1) times, so a cell of n rows gets a Poisson(n) weight.
    """
    rng = np.random.default_rng([recipe.seed, 1, part])
    tables = _build_poisson_tables()
    for start in range(0, len(cells), BLOCK_CELLS):
        block = cells[start : start + BLOCK_CELLS]
        n = row_counts[start : start + BLOCK_CELLS]
        expected = np.broadcast_to(n, (recipe.num_trees, len(n)))
        weights = (
            _sample_poisson(rng, n, recipe.num_trees, tables)
            if recipe.bootstrap
            else expected
        )
        downcast_weights = weights.astype(np.min_scalar_type(weights.max()), order="C")
        yield BootstrapBlock(
            block[:, :-1].copy(), block[:, -1].copy(), downcast_weights
        )


def build_top_level_masks(
    trees: Iterable[Sequence[TreeLevel]], n_features: int, n_bins: int
) -> np.ndarray:
    """Build a bitmask per (feature, bin, tree) of the reachable open nodes below the top levels."""
    masks = []
    for levels in trees:
        reachable = np.ones((1, n_features, n_bins), bool)
        for level in levels[:TOP_LEVELS]:
            branch_masks = np.stack([~level.goes_right, level.goes_right], axis=1)
            reachable = np.stack([reachable, reachable], axis=1)
            reachable[np.arange(len(reachable)), :, level.feature] &= branch_masks
            reachable = reachable[level.is_open]
        bits = np.uint64(1) << np.arange(len(reachable), dtype=np.uint64)
        masks.append((reachable * bits[:, None, None]).sum(axis=0))
    return np.stack(masks, axis=2).astype(np.min_scalar_type(np.max(masks)))


def route_top_levels(bins: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Return the node per (tree, cell) by intersecting masks from :func:`build_top_level_masks`.

    A cell that has already reached a leaf gets an index past the last open node.
    """
    n_trees = masks.shape[2]
    nodes = np.empty((n_trees, len(bins)), np.uint8)
    batch_size = math.ceil(_MASKS_AT_ONCE / n_trees)
    for start in range(0, len(bins), batch_size):
        columns = bins[start : start + batch_size].T
        reachable = reduce(
            iand, (mask.take(column, axis=0) for mask, column in zip(masks, columns))
        )
        nodes[:, start : start + batch_size] = np.bitwise_count(reachable - 1).T
    return nodes


def descend(
    bins: np.ndarray,
    starts: np.ndarray,
    node: np.ndarray,
    routes: Sequence[tuple],
    n_bins: int,
    spare: np.ndarray,
) -> None:
    """Advance ``node`` in place along ``routes``. ``starts`` holds each cell's ``bins`` offset."""
    for feature, child_lookup in routes:
        feature_bins = _lookup_bins(feature, node, bins, starts, spare)
        node *= n_bins
        node += feature_bins
        node[:] = child_lookup.take(node, mode="wrap")


def _lookup_bins(
    feature: np.ndarray,
    node: np.ndarray,
    bins: np.ndarray,
    starts: np.ndarray,
    spare: np.ndarray,
) -> np.ndarray:
    """Return each cell's bin for its node's feature, using ``spare`` as a scratch buffer.

    Indices are always in bounds; ``mode="wrap"`` is used only because it is the fastest mode.
    """
    feature.take(node, mode="wrap", out=spare)
    spare += starts
    return bins.take(spare, mode="wrap")


def compute_level_histograms(
    blocks: Sequence[BootstrapBlock],
    top_nodes_by_block: Sequence[np.ndarray],
    tree: int,
    levels: Sequence[TreeLevel],
    recipe: ForestConfig,
) -> np.ndarray:
    """Sum a tree's bootstrap weights by candidate, open node below ``levels``, class and bin.

    ``top_nodes_by_block`` holds the tree's :func:`route_top_levels` result for each block.
    Out-of-bag cells, over a third when rows are distinct, have zero weight and are skipped.
    """
    candidates = np.pad(recipe.candidates(tree, levels), ((0, 0), (0, 1)))
    routes = [level.routes() for level in levels[TOP_LEVELS:]]
    n_bins = recipe.n_bins
    counts = np.zeros((*candidates.shape, recipe.n_classes, n_bins))
    n_top_nodes = levels[:TOP_LEVELS][-1].is_open.sum() if levels else 1
    # Reuse buffers: allocating them per block would cost as much as the counting itself.
    max_cells = max(map(len, top_nodes_by_block), default=0)
    index_buffer = np.empty((4, max_cells), np.intp)
    weight_buffer = np.empty(max_cells)
    for block, top_nodes in zip(blocks, top_nodes_by_block):
        cells = np.flatnonzero(block.drawn[tree] > 0)
        (starts, node, offsets, spare), weights = (
            index_buffer[:, : len(cells)],
            weight_buffer[: len(cells)],
        )
        np.multiply(cells, len(recipe.categories), out=starts)
        node[:] = np.minimum(top_nodes, np.full_like(top_nodes, n_top_nodes)).take(
            cells, mode="wrap"
        )
        weights[:] = block.drawn[tree].take(cells, mode="wrap")
        descend(block.bins, starts, node, routes, n_bins, spare)
        np.multiply(node, recipe.n_classes, out=offsets)
        offsets += block.labels.take(cells, mode="wrap")
        offsets *= n_bins
        for histogram, feature in zip(counts.reshape(len(candidates), -1), candidates):
            indices = np.add(
                offsets,
                _lookup_bins(feature, node, block.bins, starts, spare),
                out=spare,
            )
            histogram += np.bincount(indices, weights, len(histogram))
    return counts[:, :-1].astype(np.min_scalar_type(int(counts[:, :-1].max())))


def gini(counts: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity from counts whose second axis is the class."""
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return 1 - np.square(proportions).sum(axis=1)


def _find_best_split(
    left: np.ndarray, whole: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index and Gini gain from counts by (node, class, split)."""
    right = whole - left
    n_left = left.sum(axis=1, keepdims=True)
    n_right = right.sum(axis=1, keepdims=True)
    squared_diff = np.square(
        left / np.maximum(n_left, 1) - right / np.maximum(n_right, 1)
    )
    balance = n_left * n_right / np.square(np.maximum(n_left + n_right, 1))
    gains = squared_diff.sum(axis=1) * balance[:, 0]
    return gains.argmax(axis=1), gains.max(axis=1)


def _split_on_feature(
    counts: np.ndarray, n_categories: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's gain and mask of bins routed right, from one feature's class histograms.

    Low-cardinality categorical features are searched over all subsets. Otherwise categories are
    sorted first: by the second class's proportion for binary labels, or by impurity for multiclass.
    """
    _, n_classes, n_bins = counts.shape
    totals = counts.sum(axis=2, keepdims=True)
    bins = np.arange(n_bins)
    if n_categories and 2**n_categories - 2 <= n_bins:
        subsets = (
            np.arange(2**n_categories)[:, None] >> np.minimum(bins, n_categories)
        ) & 1
        best, gain = _find_best_split(counts @ subsets.T, totals)
        return gain, subsets[best] == 0
    if n_categories:
        keys = (
            counts[:, 1] / np.maximum(counts.sum(axis=1), 1)
            if n_classes == 2
            else gini(counts)
        )
        order = keys.argsort(axis=1, kind="stable")
        counts = np.take_along_axis(counts, order[:, None], axis=2)
        bins = order.argsort(axis=1)
    best, gain = _find_best_split(counts.cumsum(axis=2), totals)
    return gain, bins > best[:, None]


def split_level(
    counts: np.ndarray, tree: int, levels: Sequence[TreeLevel], recipe: ForestConfig
) -> TreeLevel:
    """Build the level below ``levels`` from :func:`compute_level_histograms` summed over tasks."""
    candidates = recipe.candidates(tree, levels)
    counts = counts.astype(float)
    gains = np.zeros(candidates.shape)
    goes_right = np.zeros((*candidates.shape, recipe.n_bins), bool)
    for feature, n_categories in enumerate(recipe.categories):
        mask = candidates == feature
        gains[mask], goes_right[mask] = _split_on_feature(counts[mask], n_categories)
    best = gains.argmax(axis=0), np.arange(candidates.shape[1])
    child_counts = np.einsum(
        "ncb,snb->nsc", counts[best], [~goes_right[best], goes_right[best]]
    )
    is_open = (gains[best] > 0)[:, None] & (np.count_nonzero(child_counts, axis=2) > 1)
    return TreeLevel(
        candidates[best], gains[best], goes_right[best], child_counts, is_open
    )


def node_rows(
    levels: Sequence[TreeLevel],
    thresholds: Sequence[Sequence[float]],
    recipe: ForestConfig,
) -> Iterator[tuple]:
    """Yield a tree's nodes in MLlib's save format, merging sibling leaves with equal predictions."""
    nodes: list[tuple] = []
    for level in reversed(levels):
        subtrees, level_nodes = iter(nodes), []
        for feature, gain, goes_right, counts, is_open in zip(
            *(field.tolist() for field in level)
        ):
            leaves = [(child_counts, None, ()) for child_counts in counts]
            children = [
                next(subtrees, leaf) if expand else leaf
                for leaf, expand in zip(leaves, is_open)
            ]
            same_prediction = (
                len({child_counts.index(max(child_counts)) for child_counts in counts})
                == 1
            )
            totals = list(map(sum, zip(*counts)))
            if not gain or (
                same_prediction and not any(split for _, split, _ in children)
            ):
                level_nodes.append((totals, None, ()))
            elif n_categories := recipe.categories[feature]:
                left_categories = [
                    float(value)
                    for value in range(n_categories)
                    if not goes_right[value]
                ]
                level_nodes.append(
                    (totals, (gain, (feature, left_categories, n_categories)), children)
                )
            else:
                threshold = thresholds[feature][goes_right.index(True) - 1]
                level_nodes.append(
                    (totals, (gain, (feature, [threshold], -1)), children)
                )
        nodes = level_nodes

    for node_id, (counts, split, children) in enumerate(nodes):
        n, (gain, rule) = sum(counts), split or (-1.0, (-1, [], -1))
        child_ids = (len(nodes), len(nodes) + 1) if children else (-1, -1)
        nodes.extend(children)
        impurity = 1 - sum((count / n) ** 2 for count in counts) if n else 0.0
        prediction = float(counts.index(max(counts)))
        yield node_id, prediction, impurity, counts, int(n), gain, *child_ids, rule

"""Vectorised scoring of a saved forest on Arrow batches, matching MLlib's raw predictions exactly.

MLlib traverses each tree's node objects row by row, so scoring a large table takes far longer than
training. It only exposes leaf class counts in a saved model.
"""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from airgrade.models import tree_levels, tree_votes
from airgrade.models.tree_levels import TOP_LEVELS, TreeLevel
from airgrade.models.tree_votes import ForestArrays

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_levels)
cloudpickle.register_pickle_by_value(tree_votes)

_forest_broadcasts: WeakKeyDictionary[Model, Broadcast] = WeakKeyDictionary()


def _build_tree_levels(
    tree: pd.DataFrame, thresholds: Sequence[np.ndarray], n_bins: int
) -> tuple[list[TreeLevel], np.ndarray]:
    """Return a tree's levels and leaf class probabilities. A shallow leaf is its own left child."""
    feature = tree.feature.to_numpy()
    gain = tree.gain.to_numpy()
    rules = tree.rule.to_numpy()
    n_categories = tree.n_categories.to_numpy()
    goes_right = np.zeros((len(tree), n_bins), bool)
    for feature_idx, bin_edges in enumerate(thresholds):
        last_left_bin = bin_edges.searchsorted(
            tree.threshold.to_numpy()[feature == feature_idx]
        )
        goes_right[feature == feature_idx] = np.arange(n_bins) > last_left_bin[:, None]
    for node in np.flatnonzero(n_categories > 0):
        goes_right[node] = ~np.isin(np.arange(n_bins), rules[node])
        # MLlib routes unseen categories to the child with more categories; ties go right.
        goes_right[node, n_categories[node] :] = (
            len(rules[node]) <= n_categories[node] // 2
        )

    is_split = feature >= 0
    counts = np.stack(tree.counts)
    children = np.where(is_split[:, None], tree[["left", "right"]], tree[["id"]])
    is_open = np.column_stack([np.ones_like(is_split), is_split])
    levels, nodes = [], np.zeros(1, int)
    while is_split[nodes].any():
        level = TreeLevel(
            feature[nodes].clip(0),
            gain[nodes],
            goes_right[nodes],
            counts[children[nodes]],
            is_open[nodes],
        )
        levels.append(level)
        nodes = children[nodes][is_open[nodes]]
    totals = counts[nodes].sum(axis=1, keepdims=True)
    return levels, counts[nodes] / np.where(totals > 0, totals, 1)


def _to_forest_arrays(nodes: pd.DataFrame, n_features: int) -> ForestArrays:
    feature_splits = [
        nodes[nodes.feature == feature_idx] for feature_idx in range(n_features)
    ]
    thresholds = [
        np.unique(splits.threshold[splits.n_categories < 0])
        for splits in feature_splits
    ]
    categories = [
        int(splits.n_categories.to_numpy().max(initial=0)) for splits in feature_splits
    ]
    n_bins = 1 + max(*map(len, thresholds), *categories)
    trees = nodes.sort_values("id").groupby("tree")
    levels, leaf_probs = zip(
        *(_build_tree_levels(tree, thresholds, n_bins) for _, tree in trees)
    )
    masks = tree_levels.build_top_level_masks(levels, n_features, n_bins)
    routes = [[level.routes() for level in tree[TOP_LEVELS:]] for tree in levels]
    return ForestArrays(thresholds, categories, masks, routes, leaf_probs)


def load_forest(spark: SparkSession, path: str) -> RandomForestClassificationModel:
    """Load a saved MLlib forest and broadcast its arrays for :func:`batch_votes`."""
    forest = RandomForestClassificationModel.load(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.gain",
        "nodeData.impurityStats AS counts",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "nodeData.split.numCategories AS n_categories",
        "nodeData.split.leftCategoriesOrThreshold AS rule",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    arrays = _to_forest_arrays(nodes_df.toArrow().to_pandas(), forest.numFeatures)
    _forest_broadcasts[forest] = spark.sparkContext.broadcast(tuple(arrays))
    return forest


def scores_batches(model: Model) -> bool:
    """Return whether the model supports batch scoring, i.e. it came from :func:`load_forest`.

    This is true for all forests trained on large tables.
    """
    return model in _forest_broadcasts


def batch_votes(model: Model, features: Sequence[str]) -> Column:
    """Return ``rawPrediction`` as an array column. The model must pass :func:`scores_batches`."""
    forest_broadcast = _forest_broadcasts[model]

    @arrow_udf("array<double>")
    def forest_votes(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        votes = ForestArrays(*forest_broadcast.value).votes(values)
        offsets = np.arange(0, votes.size + 1, votes.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, votes.ravel())

    return forest_votes(*[col(name).cast("double") for name in features])

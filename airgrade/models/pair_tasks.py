"""Executor-side pandas functions that :mod:`airgrade.models.pair_forests` runs per pair or shard."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd

from airgrade.layout import FEATURES, SITES, TRAIN_RATE
from airgrade.models.features import LABELS
from airgrade.models.small_forest import (
    BinnedRows,
    ForestShape,
    find_best_splits,
    compute_bin_edges,
)

# As in MLlib, bin edges come from a sample: the training fraction of a pair's first rows by "draw".
BINNING_ROWS = 1000


def _train_size(n_rows: int) -> int:
    return math.ceil(Fraction(str(TRAIN_RATE)) * n_rows)


def _to_feature_matrix(examples: pd.DataFrame) -> np.ndarray:
    return examples[list(FEATURES)].to_numpy(float)


def _compute_bin_edges(sorted_pdf: pd.DataFrame) -> np.ndarray:
    return compute_bin_edges(
        _to_feature_matrix(
            sorted_pdf.head(_train_size(min(len(sorted_pdf), BINNING_ROWS)))
        )
    )


def _build_binned_rows(
    sorted_pdf: pd.DataFrame, n_train: int, cuts: np.ndarray, shape: ForestShape
) -> BinnedRows:
    train_pdf = sorted_pdf.head(n_train)
    labels = train_pdf[list(LABELS)].to_numpy()
    sort_keys = train_pdf["draw"].to_numpy()
    return BinnedRows(_to_feature_matrix(sorted_pdf), labels, sort_keys, cuts, shape)


def _attach_predictions(
    sorted_pdf: pd.DataFrame, n_train: int, predictions: np.ndarray
) -> pd.DataFrame:
    prediction_cols = {
        f"prediction_{site}": bands for site, bands in zip(SITES, predictions)
    }
    is_train = np.arange(len(sorted_pdf)) < n_train
    return sorted_pdf[["row_id", "pair_id", *LABELS]].assign(
        is_train=is_train, **prediction_cols
    )


def predict_pair(examples: pd.DataFrame, shape: ForestShape) -> pd.DataFrame:
    """Split a pair into training and test rows, fit its forests and score every row."""
    sorted_pdf = examples.sort_values("draw")
    n_train = _train_size(len(examples))
    binned_rows = _build_binned_rows(
        sorted_pdf, n_train, _compute_bin_edges(sorted_pdf), shape
    )
    for level in range(shape.max_depth):
        binned_rows.descend(find_best_splits(binned_rows.counts(), level, shape))
    return _attach_predictions(
        sorted_pdf, n_train, binned_rows.predict(binned_rows.counts())
    )


def new_model(first_rows: pd.DataFrame) -> pd.DataFrame:
    """Initialise a pair's model with bin edges and no tree levels."""
    cuts = _compute_bin_edges(first_rows.sort_values("draw"))
    return first_rows[["pair_id"]].head(1).assign(cuts=[cuts], levels=[[]])


def _route_rows_to_nodes(
    sorted_pdf: pd.DataFrame, model: pd.Series, shape: ForestShape
) -> BinnedRows:
    binned_rows = _build_binned_rows(sorted_pdf, model["n_train"], model["cuts"], shape)
    for splits in model["levels"][: shape.max_depth]:
        binned_rows.descend(splits)
    return binned_rows


def count_shard(
    examples: pd.DataFrame, model: pd.Series, shape: ForestShape
) -> pd.DataFrame:
    """Return a shard's non-zero class counts for the next level of its pair's model."""
    counts = (
        _route_rows_to_nodes(examples.sort_values("draw"), model, shape)
        .counts()
        .astype(np.int64)
    )
    cells = np.flatnonzero(counts)
    return pd.DataFrame(
        {"pair_id": model["pair_id"], "cell": cells, "n": counts[cells]}
    )


def compute_tree_level(
    totals: pd.DataFrame, level: int, shape: ForestShape
) -> pd.DataFrame:
    """Compute a pair's next level from summed shard counts: splits, or leaf counts at max depth."""
    counts = np.zeros(math.prod(shape.count_axes(level)), np.int64)
    counts[totals.cell] = totals.n
    new_level = (
        counts if level == shape.max_depth else find_best_splits(counts, level, shape)
    )
    return totals[["pair_id"]].head(1).assign(new=[new_level])


def predict_shard(
    examples: pd.DataFrame, model: pd.Series, shape: ForestShape
) -> pd.DataFrame:
    """Score a shard with its pair's trained model."""
    sorted_pdf = examples.sort_values("draw")
    predictions = _route_rows_to_nodes(sorted_pdf, model, shape).predict(
        model["levels"][-1]
    )
    return _attach_predictions(sorted_pdf, model["n_train"], predictions)

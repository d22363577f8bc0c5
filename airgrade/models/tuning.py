"""Forest size tuning and feature selection by cross-validated weighted F1.

MLlib's ``CrossValidator`` trains every candidate from scratch on its own copy of each fold, one
fold at a time. Here all folds run in parallel on a shared training set. Because trees are
independent, larger candidates are built incrementally by adding trees to the next smaller one. On
large tables, shallower candidates are obtained by truncating the deepest one instead of retraining.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise, product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, zip_with

from airgrade.concurrency import run_in_parallel
from airgrade.functions.draws import fold_number
from airgrade.functions.numbers import SIGNIFICANT_DECIMALS
from airgrade.layout import BAND_EDGES, BANDS, FEATURES, FOLDS, SEED, SITES
from airgrade.models.batch_scoring import batch_votes, scores_batches
from airgrade.models.counted_forest import truncate_forest
from airgrade.models.features import LABELS
from airgrade.models.forests import (
    SHALLOW,
    Forest,
    ForestSize,
    fit_model,
    build_forest_estimator,
    should_fit_from_counts,
    to_labelled_vectors,
    argmax_class,
)
from airgrade.models.site_forests import SiteForests
from airgrade.models.training_set import get_nonempty_label_columns, shared_training_set
from airgrade.operators.evaluation import model_metrics
from airgrade.operators.imputation import Means
from airgrade.sources.store import create_literal_df

# Default hyperparameter grid.
TREE_COUNTS = (50, 100)
DEPTHS = (5, 10)

_SCORES_SCHEMA = (
    "site string, num_trees int, max_depth int, cv_f1 double, chosen boolean"
)


class InsufficientDataError(ValueError):
    """Raised when cross-validation cannot run because a fold is empty."""


class ValidationResult(NamedTuple):
    """A forest's weighted F1 and feature importances, for one fold or averaged across folds."""

    f1: float
    importances: np.ndarray


class EliminationStep(NamedTuple):
    """The remaining features, dropped feature and score of one backward elimination step."""

    features: tuple[str, ...]
    dropped: str | None
    cv_f1: float


def param_grid(
    tree_counts: Sequence[int] = TREE_COUNTS, depths: Sequence[int] = DEPTHS
) -> tuple[ForestSize, ...]:
    """Return every combination of tree count and depth."""
    return tuple(
        ForestSize(*size) for size in product(sorted({*tree_counts}), sorted({*depths}))
    )


CANDIDATES = param_grid()


def with_folds(train_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add a ``fold`` column derived from the row id, so every candidate uses the same folds."""
    return train_df.withColumn("fold", fold_number(id_columns, FOLDS))


def _add_votes(
    forest: Forest, df: DataFrame, vote_column: str, features: Sequence[str]
) -> DataFrame:
    """Add a forest's votes to the running totals in ``vote_column``."""
    if scores_batches(forest):
        scored_df = df
        forest_votes = batch_votes(forest, features)
    else:
        scored_df = forest.transform(df)
        forest_votes = vector_to_array(col("rawPrediction"))
    total = zip_with(vote_column, forest_votes, lambda acc, x: acc + x)
    return scored_df.withColumn(vote_column, total).select(*df.columns)


def _evaluate_fold(
    vectors_df: DataFrame,
    fold: int,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    features: Sequence[str],
    n_classes: int,
) -> dict[ForestSize, ValidationResult]:
    """Train a forest with ``fold`` held out and evaluate on it at each tree count and depth."""
    vote_columns = {depth: f"votes_{depth}" for depth in depths}
    in_fold = col("fold") == fold
    max_depth = max(depths)
    initial_votes = dict.fromkeys(vote_columns.values(), lit([0.0] * n_classes))
    scored_df = vectors_df.filter(in_fold).withColumns(initial_votes)
    total_importances = dict.fromkeys(depths, 0.0)
    importances = {}
    sizes = {}
    for n_fitted, n_trees in pairwise([0, *tree_counts]):
        estimator = build_forest_estimator(
            ForestSize(n_trees - n_fitted, max_depth), seed=SEED + n_fitted
        )
        deepest_forest = fit_model(estimator, vectors_df.filter(~in_fold), features)
        for depth in depths:
            forest = (
                deepest_forest
                if depth == max_depth
                else truncate_forest(deepest_forest, depth)
            )
            name = f"{n_trees}_{depth}"
            scored_df = _add_votes(forest, scored_df, vote_columns[depth], features)
            scored_df = scored_df.withColumn(
                name, argmax_class(col(vote_columns[depth]))
            )
            total_importances[depth] += (
                n_trees - n_fitted
            ) * forest.featureImportances.toArray()
            importances[name] = total_importances[depth] / n_trees
            sizes[name] = ForestSize(n_trees, depth)

    confusion_df = (
        scored_df.unpivot("label", list(sizes), "size", "prediction")
        .groupBy("size", "label", "prediction")
        .agg(count("*").alias("n"))
    )
    metrics = model_metrics(confusion_df, ["size"], range(n_classes)).collect()
    return {
        sizes[row.size]: ValidationResult(row.f1, importances[row.size])
        for row in metrics
    }


def _group_candidates_by_fit(
    candidates: Sequence[ForestSize], fit_from_counts: bool
) -> list[tuple[tuple, tuple]]:
    """Group candidates into (depths, tree counts) that can share one forest, deepest first."""
    groups = defaultdict(list)
    for depth in sorted({size.max_depth for size in candidates}, reverse=True):
        tree_counts = tuple(sorted(n for n, d in candidates if d == depth))
        groups[tree_counts, None if fit_from_counts and depth else depth].append(depth)
    return [(tuple(depths), tree_counts) for (tree_counts, _), depths in groups.items()]


def cross_validate(
    train_df: DataFrame,
    label: str,
    candidates: Sequence[ForestSize] = CANDIDATES,
    features: Sequence[str] = FEATURES,
    n_classes: int = len(BANDS),
) -> dict[ForestSize, ValidationResult]:
    """Run k-fold cross-validation and return each candidate's results averaged across folds."""
    vectors_df = to_labelled_vectors(train_df, label, features, n_classes)
    fold_sizes = dict(vectors_df.groupBy("fold").count().collect())
    if len(fold_sizes) < FOLDS:
        raise InsufficientDataError(
            f"There are too few training rows to fill {FOLDS} folds."
        )

    def plan_trials(fold: int) -> list[tuple]:
        n_train = sum(
            n for fold_id, n in fold_sizes.items() if fold_id not in (fold, None)
        )
        return [
            (fold, *group)
            for group in _group_candidates_by_fit(
                candidates, should_fit_from_counts(n_train)
            )
        ]

    def run_trial(trial: tuple) -> dict[ForestSize, ValidationResult]:
        return _evaluate_fold(vectors_df, *trial, features, n_classes)

    trials = [trial for fold in range(FOLDS) for trial in plan_trials(fold)]
    deepest_first = sorted(trials, key=lambda trial: -max(trial[1]))
    results = run_in_parallel(train_df.sparkSession, run_trial, deepest_first)

    def average_folds(size: ForestSize) -> ValidationResult:
        fold_results = [
            results[trial][size] for trial in trials if size.max_depth in trial[1]
        ]
        f1 = round(fmean(result.f1 for result in fold_results), SIGNIFICANT_DECIMALS)
        return ValidationResult(
            f1, np.mean([result.importances for result in fold_results], axis=0)
        )

    return {size: average_folds(size) for size in candidates}


def fit_best_model(
    train_df: DataFrame,
    label: str,
    scores: Mapping[ForestSize, float | None],
    features: Sequence[str] = FEATURES,
    n_classes: int = len(BANDS),
) -> tuple[ForestSize, Forest]:
    """Refit the highest-scoring candidate on all rows. Ties go to the smaller forest."""
    best_size = max(sorted(scores), key=lambda size: scores[size] or 0.0)
    vectors_df = to_labelled_vectors(train_df, label, features, n_classes)
    return best_size, fit_model(build_forest_estimator(best_size), vectors_df, features)


def _labelled_sites(train_df: DataFrame) -> list[str]:
    return [
        SITES[LABELS.index(label)]
        for label in get_nonempty_label_columns(train_df, LABELS)
    ]


def tune_site_forests(
    folds_df: DataFrame,
    means: Means,
    candidates: Sequence[ForestSize] = CANDIDATES,
    features: Sequence[str] = FEATURES,
    edges: Sequence[float] = BAND_EDGES,
) -> tuple[SiteForests, DataFrame]:
    """Return each site's best forest and a table of ``cv_f1`` and ``chosen`` for every candidate.

    With too few rows to fill the folds, the scores are null and the smallest forest is chosen.
    """
    spark = folds_df.sparkSession
    n_classes = len(edges) + 1
    with shared_training_set(folds_df, [*LABELS, "fold"], features) as train_df:

        def tune_site(site: str) -> tuple[Forest, list[tuple]]:
            label = f"band_{site}"
            try:
                cv_results = cross_validate(
                    train_df, label, candidates, features, n_classes
                )
                scores = {size: result.f1 for size, result in cv_results.items()}
            except InsufficientDataError:
                scores = dict.fromkeys(candidates)
            best_size, forest = fit_best_model(
                train_df, label, scores, features, n_classes
            )
            return forest, [
                (site, *size, f1, size == best_size) for size, f1 in scores.items()
            ]

        results = run_in_parallel(spark, tune_site, _labelled_sites(train_df))
    forests = {site: forest for site, (forest, _) in results.items()}
    scores = [row for _, rows in results.values() for row in rows]
    return SiteForests(forests, means, features, edges), create_literal_df(
        spark, scores, _SCORES_SCHEMA
    )


def backward_elimination(
    folds_df: DataFrame, features: Sequence[str] = FEATURES, size: ForestSize = SHALLOW
) -> dict[str, list[EliminationStep]]:
    """For each site, drop the least important feature and refit until F1 decreases or one remains.

    Returns all steps by site letter, including the step at which F1 decreased.
    """
    with shared_training_set(folds_df, [*LABELS, "fold"], features) as train_df:

        def eliminate_features(site: str) -> list[EliminationStep]:
            steps: list[EliminationStep] = []
            remaining, dropped = tuple(features), None
            while remaining:
                f1, importances = cross_validate(
                    train_df, f"band_{site}", [size], remaining
                )[size]
                steps.append(EliminationStep(remaining, dropped, f1))
                if len(steps) > 1 and f1 < steps[-2].cv_f1:
                    break
                dropped = remaining[importances.argmin()]
                remaining = tuple(name for name in remaining if name != dropped)
            return steps

        return run_in_parallel(
            train_df.sparkSession, eliminate_features, _labelled_sites(train_df)
        )

"""Train and score distributed random forests."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, array_position, col, lit

from airgrade.concurrency import run_in_parallel
from airgrade.layout import BANDS, FEATURES, SEED
from airgrade.models.batch_scoring import batch_votes, scores_batches
from airgrade.models.counted_forest import fit_counted
from airgrade.models.features import assemble_features
from airgrade.models.training_set import MAX_UNCOUNTED_ROWS, training_set
from airgrade.models.tree_levels import ForestConfig

Forest = RandomForestClassificationModel

BINS = 32
# Node IDs are cached per row between passes; checkpoint at this interval to truncate their lineage.
PASSES_PER_CHECKPOINT = 20


class ForestSize(NamedTuple):
    """The number of trees in a forest and their maximum depth."""

    num_trees: int
    max_depth: int


SHALLOW = ForestSize(num_trees=50, max_depth=5)
DEEP = ForestSize(num_trees=50, max_depth=10)


def build_forest_estimator(
    size: ForestSize = SHALLOW, seed: int = SEED, bins: int = BINS
) -> RandomForestClassifier:
    """Build a seeded Gini random forest estimator for the output of :func:`to_labelled_vectors`."""
    return RandomForestClassifier(
        numTrees=size.num_trees,
        maxDepth=size.max_depth,
        maxBins=bins,
        impurity="gini",
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=PASSES_PER_CHECKPOINT,
    )


def to_labelled_vectors(
    train: DataFrame,
    label: str,
    features: Sequence[str] = FEATURES,
    classes: int = len(BANDS),
) -> DataFrame:
    """Drop unlabelled rows and add the ``features`` and ``label`` columns that MLlib expects.

    The label metadata declares all classes, so even those unseen in training get a probability.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": classes}}
    return (
        assemble_features(train.dropna(subset=label), features)
        .withColumn("label", col(label).cast("double"))
        .withMetadata("label", label_metadata)
    )


def _get_feature_cardinalities(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, ...]:
    """Return the number of categories for each indexed feature, and 0 for all others."""
    attributes = (df.schema[name].metadata.get("ml_attr", {}) for name in features)
    return tuple(len(attribute.get("vals", ())) for attribute in attributes)


def should_fit_from_counts(n_rows: int) -> bool:
    """Return whether ``n_rows`` is large enough to train with :func:`fit_counted`."""
    return n_rows > MAX_UNCOUNTED_ROWS


def fit_model(
    estimator: Estimator,
    vectors_df: DataFrame,
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
) -> Model:
    """Fit an estimator on all rows of :func:`to_labelled_vectors`; pass ``n_rows`` to skip a count.

    On large tables, forests and trees are trained by :func:`fit_counted` with Gini impurity and the
    estimator's size, bins and seed. The algorithm is the same, but the random samples differ.
    """
    is_forest = isinstance(estimator, RandomForestClassifier)
    is_tree_based = is_forest or isinstance(estimator, DecisionTreeClassifier)
    depth = estimator.getMaxDepth() if is_tree_based else 0
    if not depth or not should_fit_from_counts(n_rows := n_rows or vectors_df.count()):
        return estimator.fit(vectors_df)
    config = ForestConfig(
        num_trees=estimator.getNumTrees() if is_forest else 1,
        max_depth=depth,
        n_bins=estimator.getMaxBins(),
        n_classes=vectors_df.schema["label"].metadata["ml_attr"]["num_vals"],
        categories=_get_feature_cardinalities(vectors_df, features),
        bootstrap=is_forest and estimator.getBootstrap(),
        seed=estimator.getSeed() % 2**63,
    )
    return fit_counted(vectors_df, features, n_rows, config)


def fit_per_target(
    df: DataFrame,
    labels: Sequence[str],
    size: ForestSize = SHALLOW,
    features: Sequence[str] = FEATURES,
    classes: int = len(BANDS),
) -> dict[str, Forest]:
    """Fit one forest per label column, in parallel on a shared training set.

    All-null label columns are skipped. Every category of an indexed feature gets its own bin.
    """
    bins = max(BINS, *_get_feature_cardinalities(df, features))
    n_rows, *counts = df.agg(F.count("*"), *map(F.count, labels)).first()
    label_counts = {label: count for label, count in zip(labels, counts) if count}
    with training_set(df, labels, features, n_rows) as train_df:

        def fit(label: str) -> Forest:
            vectors_df = to_labelled_vectors(train_df, label, features, classes)
            return fit_model(
                build_forest_estimator(size, bins=bins),
                vectors_df,
                features,
                label_counts[label],
            )

        return run_in_parallel(df.sparkSession, fit, label_counts)


def fit_forest(
    df: DataFrame,
    label: str,
    size: ForestSize = SHALLOW,
    features: Sequence[str] = FEATURES,
    classes: int = len(BANDS),
) -> Forest:
    """Fit one forest that predicts the ``label`` column from the ``features`` columns."""
    forests = fit_per_target(df, [label], size, features, classes)
    if not forests:
        raise ValueError("There are no rows to train on.")
    return forests[label]


def argmax_class(votes: Column) -> Column:
    """Return the class with the most votes, breaking ties by lowest index."""
    return array_position(votes, array_max(votes)) - 1


def predict(
    model: Model | None,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    suffix: str = "",
) -> DataFrame:
    """Add integer ``prediction`` and array ``probability`` columns, with ``suffix`` appended.

    Both are null if ``model`` is None, e.g. when there was no training data.
    """
    if model is None:
        types = {"prediction": "int", "probability": "array<double>"}
        return df.withColumns(
            {n + suffix: lit(None).cast(dtype) for n, dtype in types.items()}
        )
    if scores_batches(model):
        votes = col("rawPrediction")
        class_votes = [votes[class_idx] for class_idx in range(model.numClasses)]
        return df.withColumn("rawPrediction", batch_votes(model, features)).select(
            *df.columns,
            argmax_class(votes).cast("int").alias(f"prediction{suffix}"),
            array(*[v / sum(class_votes) for v in class_votes]).alias(
                f"probability{suffix}"
            ),
        )
    return model.transform(assemble_features(df, features)).select(
        *df.columns,
        col("prediction").cast("int").alias(f"prediction{suffix}"),
        vector_to_array(col("probability")).alias(f"probability{suffix}"),
    )


def feature_importances(
    forest: Forest, features: Sequence[str] = FEATURES
) -> dict[str, float]:
    """Return each feature's share of the forest's total impurity reduction."""
    return dict(zip(features, forest.featureImportances.toArray().tolist()))

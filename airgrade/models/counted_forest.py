"""Train a random forest on a large table from aggregated counts of binned rows.

MLlib keeps several hundred bytes of objects per row during training, so a large table spills to
disk and is re-read for every level. A tree only needs a row's bin indices, so tasks here aggregate
rows with identical bins and label into *cells*. Cells are hash-partitioned and each takes about
one byte per tree.
Each level runs as one job: tasks build histograms from their cells, which are then reduced by tree.

The algorithm matches MLlib's: quantile bins, a per-row Poisson bootstrap, Gini impurity and
sqrt(n_features) candidate features per node. All rows are used, and the result is an MLlib model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from airgrade.models import cell_counts, tree_levels
from airgrade.models.batch_scoring import load_forest
from airgrade.models.cell_counts import Binning
from airgrade.models.tree_levels import BootstrapBlock, TreeLevel, ForestConfig
from airgrade.sources.store import create_literal_df
from airgrade.sources.workspace import ScratchFolder

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(cell_counts)
cloudpickle.register_pickle_by_value(tree_levels)

# Approximate sample size for computing bin edges; MLlib uses 10,000 rows.
EDGE_SAMPLE_ROWS = 100_000
# Each task shuffles one histogram per open tree node, so it needs enough cells to justify the cost.
MIN_CELLS_PER_TASK = 150_000
# Partitions are sized by row count, so a task only has this many cells if all rows are distinct.
MAX_ROWS_PER_TASK = 2_000_000

_MODEL_CLASS = "org.apache.spark.ml.classification.{}ClassificationModel"
_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""

# Maps each forest trained here to a function that rebuilds it truncated to a given depth.
_model_builders: WeakKeyDictionary[Model, Callable] = WeakKeyDictionary()


def _compute_bin_thresholds(value_counts: pa.Table, n_bins: int) -> list[float]:
    """Return midpoints between values: all if they fit ``n_bins``, else equal-frequency cuts."""
    sorted_table = value_counts.sort_by("value")
    values = sorted_table["value"].to_numpy()
    counts = sorted_table["count"].to_numpy()
    midpoints = (values[:-1] / 2 + values[1:] / 2).tolist()
    if len(midpoints) < n_bins:
        return sorted(set(midpoints))
    thresholds, stride = [], counts.sum() / n_bins
    for midpoint, cumulative_count in zip(
        midpoints, (counts.cumsum() - counts / 2)[1:].tolist()
    ):
        if cumulative_count > (len(thresholds) + 1) * stride:
            thresholds.append(midpoint)
    return sorted(set(thresholds))


def _bootstrap_blocks(
    df: DataFrame, n_rows: int, binning: Binning, recipe: ForestConfig
) -> RDD[BootstrapBlock]:
    """Aggregate rows into bootstrapped cells, sorted so recomputed partitions are deterministic."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / MAX_ROWS_PER_TASK / cores)
    n_partitions = min(math.ceil(n_rows / MIN_CELLS_PER_TASK), n_waves * cores)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return binning.tally(batches, n_partitions)

    def bootstrap_partition(
        partition_id: int, chunks: Iterable[tuple[int, bytes]]
    ) -> Iterator[BootstrapBlock]:
        codes, counts = binning.combine(cells for _, cells in chunks)
        return tree_levels.bootstrap_blocks(codes, counts, partition_id, recipe)

    counts_df = df.mapInArrow(count_cells, "part int, cells binary")
    return counts_df.repartitionById(n_partitions, "part").rdd.mapPartitionsWithIndex(
        bootstrap_partition
    )


def _compute_next_levels(
    blocks: RDD[BootstrapBlock],
    active_trees: dict[int, list[TreeLevel]],
    recipe: ForestConfig,
) -> list[tuple[int, TreeLevel]]:
    """Compute the next level of each active tree. Only splits are collected, not histograms."""

    def build_histograms(
        partition: Iterable[BootstrapBlock],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_blocks = list(partition)
        masks = tree_levels.build_top_level_masks(
            active_trees.values(), len(recipe.categories), recipe.n_bins
        )
        nodes = [
            tree_levels.route_top_levels(block.bins, masks) for block in local_blocks
        ]
        for (tree_id, levels), *top_nodes in zip(active_trees.items(), *nodes):
            yield tree_id, tree_levels.compute_level_histograms(
                local_blocks, top_nodes, tree_id, levels, recipe
            )

    def find_splits(tree_counts: tuple[int, np.ndarray]) -> tuple[int, TreeLevel]:
        tree_id, counts = tree_counts
        return tree_id, tree_levels.split_level(
            counts, tree_id, active_trees[tree_id], recipe
        )

    n_partitions = min(len(active_trees), blocks.getNumPartitions())
    histograms = blocks.mapPartitions(build_histograms).reduceByKey(
        partial(np.add, dtype=float), n_partitions
    )
    return histograms.map(find_splits).collect()


def _grow_trees(
    blocks: RDD[BootstrapBlock], recipe: ForestConfig
) -> dict[int, list[TreeLevel]]:
    trees: dict[int, list[TreeLevel]] = {
        tree_id: [] for tree_id in range(recipe.num_trees)
    }
    active_trees = dict(trees)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active_trees:
            for tree_id, level in _compute_next_levels(blocks, active_trees, recipe):
                trees[tree_id].append(level)
                if len(trees[tree_id]) >= recipe.max_depth or not level.is_open.any():
                    del active_trees[tree_id]
    finally:
        blocks.unpersist()
    return trees


def _to_mllib_model(
    spark: SparkSession, nodes: RDD, recipe: ForestConfig
) -> RandomForestClassificationModel:
    """Write the nodes in MLlib's persistence format and load them back as a model."""
    params = {
        "maxDepth": recipe.max_depth,
        "maxBins": recipe.n_bins,
        "seed": recipe.seed,
    }

    def build_metadata(model_type: str, **extra_params) -> str:
        return json.dumps(
            {
                "class": _MODEL_CLASS.format(model_type),
                "uid": f"{model_type}Classifier",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "paramMap": {"impurity": "gini", **params, **extra_params},
                "defaultParamMap": {},
                "numFeatures": len(recipe.categories),
                "numClasses": recipe.n_classes,
                "numTrees": recipe.num_trees,
            }
        )

    metadata = build_metadata(
        "RandomForest", numTrees=recipe.num_trees, bootstrap=recipe.bootstrap
    )
    tree_metadata_df = spark.range(recipe.num_trees, numPartitions=1).select(
        col("id").cast("int").alias("treeID"),
        lit(build_metadata("DecisionTree")).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    with ScratchFolder(spark, "forest") as scratch:
        path = scratch.path()
        create_literal_df(spark, [(metadata,)], "value string").write.text(
            f"{path}/metadata"
        )
        tree_metadata_df.write.parquet(f"{path}/treesMetadata")
        nodes_df = spark.createDataFrame(nodes, _NODES_SCHEMA, verifySchema=False)
        nodes_df.write.parquet(f"{path}/data")
        return load_forest(spark, path)


def fit_counted(
    train: DataFrame, features: Sequence[str], n_rows: int, recipe: ForestConfig
) -> RandomForestClassificationModel:
    """Fit a forest on all ``n_rows`` rows of a training set with ``features`` and ``label``."""
    spark = train.sparkSession
    feature_cols = [
        col(name).cast("double").alias(f"x{k}") for k, name in enumerate(features)
    ]
    df = train.select(*feature_cols, "label")
    sample_df = df.sample(min(EDGE_SAMPLE_ROWS / n_rows, 1.0), recipe.seed)
    values_df = sample_df.select(
        posexplode(array(df.columns[:-1])).alias("feature", "value")
    )
    value_counts = values_df.groupBy("feature", "value").count().toArrow()
    thresholds = [
        [index + 0.5 for index in range(n_categories - 1)]
        or _compute_bin_thresholds(
            value_counts.filter(pc.field("feature") == feature), recipe.n_bins
        )
        for feature, n_categories in enumerate(recipe.categories)
    ]
    binning = Binning(
        thresholds, bits=(max(recipe.n_bins, recipe.n_classes) - 1).bit_length()
    )
    trees = _grow_trees(_bootstrap_blocks(df, n_rows, binning, recipe), recipe)
    n_partitions = min(len(trees), spark.sparkContext.defaultParallelism)

    def build_model(depth: int) -> RandomForestClassificationModel:
        truncated_trees = [
            (tree_id, levels[:depth]) for tree_id, levels in trees.items()
        ]
        nodes = spark.sparkContext.parallelize(
            truncated_trees, n_partitions
        ).flatMapValues(
            partial(tree_levels.node_rows, thresholds=thresholds, recipe=recipe)
        )
        return _to_mllib_model(spark, nodes, recipe._replace(max_depth=depth))

    forest = build_model(recipe.max_depth)
    _model_builders[forest] = build_model
    return forest


def truncate_forest(forest: Model, depth: int) -> RandomForestClassificationModel:
    """Truncate a forest from :func:`fit_counted` to a smaller ``depth``.

    Random sampling does not depend on the maximum depth, so this is equivalent to retraining.
    """
    return _model_builders[forest](depth)

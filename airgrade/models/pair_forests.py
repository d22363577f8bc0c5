"""Train a separate forest per site, scaling to any number of pairs of any size.

All pairs use the same histogram-based algorithm. A typical pair is trained in a single task.
Oversized pairs are sharded, and their class counts are aggregated after each level, for all such
pairs at once. Both paths produce the same train/test split, trees and predictions.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    floor,
    greatest,
    isnull,
    lit,
    when,
)

from airgrade.functions.clock import has_valid_date_and_hour
from airgrade.functions.draws import random_sort_key, split_name
from airgrade.layout import BANDS, FEATURES, MEASURES, SEED, SITES, TRAIN_RATE
from airgrade.models import pair_tasks, small_forest
from airgrade.models.features import LABELS
from airgrade.models.forests import SHALLOW, ForestSize
from airgrade.models.small_forest import ForestShape
from airgrade.operators.cleaning import date_parts
from airgrade.operators.imputation import (
    fill_constant,
    fill_with_group_means,
    group_means,
)
from airgrade.operators.labelling import with_bands
from airgrade.operators.sites import unpivot_sites
from airgrade.sources.workspace import ScratchFolder

# Covers over five years of hourly rows and needs a few hundred megabytes of memory per task.
MAX_ROWS_IN_TASK = 50_000

_SHARD_KEYS = ("pair_id", "shard")
_MODEL_SCHEMA = "pair_id bigint, cuts array<double>, levels array<array<bigint>>"
_LEVEL_SCHEMA = "pair_id bigint, new array<bigint>"
_PREDICTION_SCHEMA = """
    row_id bigint, pair_id bigint, is_train boolean,
    band_a int, band_b int, prediction_a int, prediction_b int
"""

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(small_forest)
cloudpickle.register_pickle_by_value(pair_tasks)


def compute_pair_statistics(archive_df: DataFrame) -> DataFrame:
    """Compute each pair's ``n_rows`` and its means over rows with a valid date and hour.

    A pair is flagged as ``skipped`` if any of its means is null.
    """
    masked_df = archive_df.withColumns(
        {name: when(has_valid_date_and_hour(), col(name)) for name in MEASURES}
    )
    has_null_mean = greatest(*[isnull(f"mean_{name}") for name in MEASURES])
    return group_means(masked_df, MEASURES, ["pair_id"]).withColumn(
        "skipped", has_null_mean
    )


def _training_quotas(df: DataFrame) -> DataFrame:
    """Compute how many leading rows of each shard, in ``draw`` order, are in the training set."""
    train_rate = Fraction(str(TRAIN_RATE))
    shard_size = col("count")
    window = Window.partitionBy("pair_id")
    train_size = ceil(
        F.sum(shard_size).over(window) * train_rate.numerator / train_rate.denominator
    )
    shard_offset = F.sum(shard_size).over(window.orderBy("shard")) - shard_size
    quota = greatest(train_size - shard_offset, lit(0)).alias("n_train")
    return df.groupBy(*_SHARD_KEYS).count().select(*_SHARD_KEYS, quota)


def _predict_in_tasks(examples_df: DataFrame, shape: ForestShape) -> DataFrame:
    pairs = examples_df.groupBy("pair_id")
    return pairs.applyInPandas(
        lambda pdf: pair_tasks.predict_pair(pdf, shape), _PREDICTION_SCHEMA
    )


def _predict_in_shards(
    examples_df: DataFrame, shape: ForestShape, scratch: ScratchFolder
) -> DataFrame:
    # Shard by ranges of the random sort key so that training rows fall in the first shards.
    shard = floor(col("draw") / 2.0**64 * col("tasks"))
    sharded_df = scratch.keep(examples_df.withColumn("shard", shard))
    quotas_df = scratch.keep(_training_quotas(sharded_df))
    row_number = F.row_number().over(Window.partitionBy("pair_id").orderBy("draw"))
    sample_df = sharded_df.withColumn("place", row_number).where(
        col("place") <= pair_tasks.BINNING_ROWS
    )
    models_df = scratch.keep(
        sample_df.groupBy("pair_id").applyInPandas(pair_tasks.new_model, _MODEL_SCHEMA)
    )

    def apply_per_shard(func: Callable, schema: str) -> DataFrame:
        cogrouped = sharded_df.groupBy(*_SHARD_KEYS).cogroup(
            quotas_df.join(models_df, "pair_id").groupBy(*_SHARD_KEYS)
        )
        return cogrouped.applyInPandas(
            lambda pdf, model: func(pdf, model.iloc[0], shape), schema
        )

    def append_level(level: int) -> DataFrame:
        counts_df = apply_per_shard(
            pair_tasks.count_shard, "pair_id bigint, cell int, n bigint"
        )
        totals = (
            counts_df.groupBy("pair_id", "cell")
            .agg(F.sum("n").alias("n"))
            .groupBy("pair_id")
        )
        level_df = totals.applyInPandas(
            lambda pdf: pair_tasks.compute_tree_level(pdf, level, shape), _LEVEL_SCHEMA
        )
        levels = array_append("levels", col("new")).alias("levels")
        return models_df.join(level_df, "pair_id").select("pair_id", "cuts", levels)

    for level in range(shape.max_depth + 1):
        models_df = scratch.keep(append_level(level))
    return apply_per_shard(pair_tasks.predict_shard, _PREDICTION_SCHEMA)


def score_each_pair(
    archive_df: DataFrame,
    stats_df: DataFrame,
    scratch: ScratchFolder,
    size: ForestSize = SHALLOW,
    max_rows_in_task: int = MAX_ROWS_IN_TASK,
) -> DataFrame:
    """Fit each site's forest on a random 80% of its pair's rows, then score all rows.

    ``stats_df`` comes from :func:`compute_pair_statistics`. The result is only valid until
    ``scratch`` is cleaned up.
    """
    shape = ForestShape(len(FEATURES), len(SITES), len(BANDS), *size, SEED)
    valid_pairs_df = stats_df.where(~col("skipped")).drop("skipped")
    valid_pairs_df = valid_pairs_df.withColumn(
        "tasks", ceil(col("n_rows") / max_rows_in_task)
    )
    imputed_df = fill_with_group_means(
        archive_df.where(has_valid_date_and_hour()),
        valid_pairs_df,
        MEASURES,
        ["pair_id"],
    )
    labelled_df = with_bands(date_parts(fill_constant(imputed_df)))
    sort_key = random_sort_key(["row_id"], "train").alias("draw")
    examples_df = labelled_df.select(
        "row_id", "pair_id", "tasks", sort_key, *FEATURES, *LABELS
    )

    is_large = col("tasks") > 1
    predictions_df = _predict_in_tasks(examples_df.where(~is_large), shape)
    if not valid_pairs_df.where(is_large).isEmpty():
        predictions_df = predictions_df.union(
            _predict_in_shards(examples_df.where(is_large), shape, scratch)
        )

    split_df = predictions_df.withColumn("split", split_name(col("is_train")))
    scored_df = unpivot_sites(
        split_df, ["row_id", "pair_id", "split"], ["band", "prediction"]
    )
    return scored_df.withColumnRenamed("band", "label")

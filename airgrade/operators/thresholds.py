"""Custom band edges, either configured per network or learned from the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    sort_array,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.numbers import is_finite
from airgrade.layout import BAND_EDGES
from airgrade.operators import lloyd
from airgrade.operators.joins import BROADCAST_KEYS
from airgrade.sources.workspace import materialize

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(lloyd)

START_CENTRES = (0.1, 0.3, 0.5, 0.7)
REFINEMENTS = 20
# Groups with more distinct values than this (48 MB with counts) never run in a single task.
MAX_VALUES_IN_TASK = 2_000_000
_REFINED_SCHEMA = "group bigint, band int, upper_edge double, n bigint, centre double"
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def finite_values(
    df: DataFrame, columns: Sequence[str], *id_cols: str | Column
) -> DataFrame:
    """Unpivot ``columns`` into a single ``value`` column, keeping only finite values."""
    unpivoted = df.select(*id_cols, explode(array(*columns)).alias("value"))
    return unpivoted.where(is_finite("value"))


def with_network_band(values: DataFrame, networks: DataFrame) -> DataFrame:
    """Bucket ``value`` by its network's ``band_edges``, falling back to the standard edges.

    Adds ``band`` and its bounds ``lower_edge`` and ``upper_edge``, which are null if unbounded.
    The edges are counted and, if few enough, broadcast to avoid a skewed join on ``network_id``.
    """
    clean_edges = sort_array(
        array_distinct(F.filter("band_edges", lambda edge: is_finite(edge)))
    )
    network_edges = networks.select("network_id", clean_edges.alias("edges")).where(
        F.size("edges") > 0
    )
    if network_edges.select(explode("edges")).count() <= BROADCAST_KEYS:
        network_edges = broadcast(network_edges)
    edges_below = F.filter("edges", lambda edge: edge < col("value"))
    return (
        values.join(network_edges, "network_id", "left")
        .withColumn("edges", coalesce("edges", lit(list(BAND_EDGES))))
        .withColumn("band", F.size(edges_below))
        .withColumn("lower_edge", get("edges", col("band") - 1))
        .withColumn("upper_edge", get("edges", "band"))
        .drop("edges")
    )


def _refine_in_tasks(
    histogram: DataFrame, initial_centres: Sequence[float], iterations: int
) -> DataFrame:
    def refine_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy()
        counts = pdf["count"].to_numpy()

        def compute_band_stats(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            bands = np.searchsorted(edges[0], values)
            sizes = np.bincount(bands, counts, len(initial_centres))
            return (
                sizes[None],
                np.bincount(bands, counts * values, len(initial_centres))[None],
            )

        return lloyd.run_lloyd_iterations(
            key, compute_band_stats, initial_centres, iterations
        )

    return histogram.groupBy("group").applyInPandas(refine_group, _REFINED_SCHEMA)


def _refine_distributed(
    histogram: DataFrame,
    groups: Sequence[int],
    initial_centres: Sequence[float],
    iterations: int,
) -> DataFrame:
    spark = histogram.sparkSession
    band = risk_band(
        col("value"), [col("edges")[index] for index in range(len(initial_centres) - 1)]
    )

    def compute_band_stats(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = zip(groups, range(len(groups)), edges.tolist())
        lookup = spark.createDataFrame(
            rows, "group bigint, place int, edges array<double>"
        )
        grouped = histogram.join(broadcast(lookup), "group").groupBy("place", band)
        sums = grouped.agg(F.sum("count"), F.sum(col("count") * col("value")))
        sizes, totals = np.zeros((2, len(groups), len(initial_centres)))
        for group_index, band_index, size, total in sums.collect():
            sizes[group_index, band_index], totals[group_index, band_index] = (
                size,
                total,
            )
        return sizes, totals

    refined = lloyd.run_lloyd_iterations(
        groups, compute_band_stats, initial_centres, iterations
    )
    return spark.createDataFrame(pa.Table.from_pandas(refined), _REFINED_SCHEMA)


def fit_kmeans_edges(
    values: DataFrame,
    by: str,
    initial_centres: Sequence[float] = START_CENTRES,
    iterations: int = REFINEMENTS,
    max_values_in_task: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Fit k-means on ``value`` per ``by``; return ``band``, ``upper_edge``, ``n`` and ``centre``.

    The input is scanned once to build a histogram of distinct values. Groups with at most
    ``max_values_in_task`` distinct values are each fitted in a single task. Larger groups stay
    distributed and are fitted together, with one aggregation per iteration.
    """
    histogram = materialize(values.groupBy(col(by).alias("group"), "value").count())
    group_sizes = histogram.groupBy("group").agg(count("*").alias("n_values"))
    large_groups = [
        row.group
        for row in group_sizes.where(col("n_values") > max_values_in_task).collect()
    ]
    is_large = col("group").isin(large_groups)
    refined = _refine_in_tasks(histogram.where(~is_large), initial_centres, iterations)
    if large_groups:
        refined = refined.union(
            _refine_distributed(histogram, large_groups, initial_centres, iterations)
        )
    return refined.withColumnRenamed("group", by)

"""Compute the exact two-sample Kolmogorov-Smirnov distance per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, rint, struct, try_divide, when

from airgrade.functions.numbers import round_float_noise, finite

# Cumulative counts are computed within value blocks of this width, so no task sorts a whole group.
BLOCK_WIDTH = 0.001


def compare_distributions(
    samples: Mapping[str, DataFrame], group_columns: Sequence[str]
) -> DataFrame:
    """Compare the distribution of ``value`` between two named DataFrames within each group.

    Returns each sample's finite value count (``n_<sample>``) and missing or non-finite rate
    (``<sample>_gap_share``), plus ``distance``: the maximum absolute difference between the
    empirical CDFs of their finite values.
    """
    left_df, right_df = (
        df.withColumn("side", lit(sample)) for sample, df in samples.items()
    )
    block = col("block")
    counts_df = (
        left_df.unionByName(right_df)
        .groupBy(*group_columns, finite("value").alias("value"))
        .agg(*[count_if(col("side") == sample).alias(sample) for sample in samples])
        .withColumn("block", rint(col("value") / BLOCK_WIDTH))
    )

    group_window = Window.partitionBy(*group_columns)
    totals = {}
    missing_rates = {}
    preceding_counts = {}
    for sample in samples:
        finite_count = when(block.isNotNull(), col(sample)).otherwise(0)
        n_finite = F.sum(finite_count).over(group_window)
        n_rows = F.sum(sample).over(group_window)
        totals[f"n_{sample}"] = n_finite
        missing_rates[f"{sample}_gap_share"] = try_divide(n_rows - n_finite, n_rows)
        preceding_counts[f"below_{sample}"] = (
            F.sum(finite_count).over(group_window.orderBy(block)) - finite_count
        )
    blocks_df = counts_df.groupBy(*group_columns, "block").agg(
        *[F.sum(sample).alias(sample) for sample in samples]
    )
    # A struct join key also matches null blocks, which preserves groups with no finite values.
    join_key = struct(*group_columns, block)
    offsets_df = blocks_df.withColumns(
        {**totals, **missing_rates, **preceding_counts, "key": join_key}
    ).drop(*blocks_df.columns)

    block_window = Window.partitionBy("key").orderBy("value")
    left_cdf, right_cdf = (
        try_divide(
            col(f"below_{sample}") + F.sum(sample).over(block_window), f"n_{sample}"
        )
        for sample in samples
    )
    return (
        counts_df.withColumn("key", join_key)
        .join(offsets_df, "key")
        .withColumn(
            "distance",
            when(block.isNotNull(), round_float_noise(F.abs(left_cdf - right_cdf))),
        )
        .groupBy(*group_columns)
        .agg(
            *[F.max(name).alias(name) for name in (*totals, *missing_rates, "distance")]
        )
    )

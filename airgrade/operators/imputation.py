"""Mean imputation. Null, NaN and infinite values are all treated as missing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from airgrade.functions.numbers import clamp_mean, finite, is_finite
from airgrade.layout import DEFAULT_FLAG, FLAGS, MEASURES
from airgrade.operators.joins import join_group_statistics

# Fill value for each column; None if the column had no finite values.
Means = Mapping[str, float | None]


def _mean(name: str) -> Column:
    values = finite(name)
    return clamp_mean(avg(values), F.min(values), F.max(values))


def column_means(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row with the mean of each column's finite values, computed in a single pass."""
    return df.agg(*[_mean(name).alias(name) for name in columns])


def fit_means(df: DataFrame, columns: Sequence[str] = MEASURES) -> Means:
    """Collect global means to the driver so that every later pass imputes the same values."""
    return column_means(df, columns).first().asDict()


def fill_with_means(df: DataFrame, means: Means) -> DataFrame:
    """Replace each column's missing values with its fitted mean."""
    return df.withColumns(
        {
            name: coalesce(finite(name), lit(mean).cast("double"))
            for name, mean in means.items()
        }
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str] = FLAGS, value: int = DEFAULT_FLAG
) -> DataFrame:
    """Replace nulls with a constant; by default, a missing flag is treated as not approved."""
    return df.fillna(value, subset=list(columns))


def group_means(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute each group's row count ``n_rows`` and means ``mean_<column>``."""
    means = [_mean(name).alias(f"mean_{name}") for name in columns]
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *means)


def fill_with_group_means(
    df: DataFrame, means_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace missing values with the :func:`group_means` of the row's group."""
    fill_exprs = {name: coalesce(finite(name), f"mean_{name}") for name in columns}
    joined_df = join_group_statistics(df, means_df, by)
    return joined_df.withColumns(fill_exprs).drop(*[f"mean_{name}" for name in columns])


def impute_mean(
    df: DataFrame, columns: Sequence[str] = MEASURES, by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values with the global mean, or with the group mean if ``by`` is given."""
    if by:
        return fill_with_group_means(df, group_means(df, columns, by), columns, by)
    return fill_with_means(df, fit_means(df, columns))


def with_missing_count(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``n_gaps``, the number of missing values in each row."""
    return df.withColumn(
        "n_gaps", sum((~is_finite(name)).cast("int") for name in columns)
    )


def summarize_missing_values(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return ``n_values``, ``n_gaps``, ``group_mean`` and ``overall_mean`` by group and measure."""
    measure_stats = [
        struct(
            lit(name).alias("measure"),
            count_if(is_finite(name)).alias("n_values"),
            count_if(~is_finite(name)).alias("n_gaps"),
            F.sum(finite(name)).alias("total"),
        )
        for name in columns
    ]
    group_stats = df.groupBy(*by).agg(array(*measure_stats).alias("tallies"))
    window = Window.partitionBy("measure")
    means = {
        "group_mean": try_divide("total", "n_values"),
        "overall_mean": try_divide(
            F.sum("total").over(window), F.sum("n_values").over(window)
        ),
    }
    return group_stats.select(*by, inline("tallies")).withColumns(means).drop("total")

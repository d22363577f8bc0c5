"""Sampling and train/holdout splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from airgrade.functions.draws import random_sort_key, uniform_draw
from airgrade.layout import AVERAGE_HOURS, SEED, TRAIN_RATE
from airgrade.operators.ranks import exact_quantile

SPLIT_MODES = ("share", "flat")


def stratum_counts(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each ``stratum``, including the null stratum."""
    return df.groupBy("stratum").agg(count("*").alias("n"))


def drop_null_strata(df: DataFrame) -> DataFrame:
    """Drop records or aggregated counts with a null ``stratum``."""
    return df.filter(col("stratum").isNotNull())


def stratum_fractions(
    counts: DataFrame, rate: float = TRAIN_RATE, mode: str = "share"
) -> DataFrame:
    """Add the sampling probability ``fraction`` to each row of stratum counts.

    Mode ``flat`` samples every stratum at ``rate``. Mode ``share`` multiplies the rate by the
    stratum's share of rows, which gives a much smaller training set and undersamples rare strata.
    """
    if mode not in SPLIT_MODES:
        raise ValueError(f"Unknown split mode {mode!r}; choose from {SPLIT_MODES}.")
    valid_df = drop_null_strata(counts)
    if mode == "flat":
        return valid_df.withColumn("fraction", lit(rate))
    return valid_df.withColumn(
        "fraction", rate * col("n") / valid_df.agg(F.sum("n")).scalar()
    )


def fit_fractions(
    df: DataFrame, rate: float = TRAIN_RATE, mode: str = "share"
) -> dict[str, float]:
    """Collect the sampling probability of each two-band stratum (at most 16 values)."""
    fractions = stratum_fractions(stratum_counts(df), rate, mode)
    return {row.stratum: row.fraction for row in fractions.collect()}


def fraction_of_stratum(fractions: Mapping[str, float]) -> Column:
    """Look up each row's sampling probability, defaulting to 0 for unlisted strata."""
    strata = lit(list(fractions)).cast("array<string>")
    fraction_map = map_from_arrays(
        strata, lit(list(fractions.values())).cast("array<double>")
    )
    return coalesce(try_element_at(fraction_map, col("stratum")), lit(0.0))


def stratified_sample(
    df: DataFrame,
    fractions: Mapping[str, float],
    id_columns: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add ``fraction`` and ``is_train``, which is true with that probability, without a shuffle."""
    with_fraction_df = df.withColumn("fraction", fraction_of_stratum(fractions))
    return with_fraction_df.withColumn(
        "is_train", uniform_draw(id_columns, "train", seed) < col("fraction")
    )


def exact_sample_condition(
    df: DataFrame, id_column: str, fraction: float, salt: str, seed: int = SEED
) -> Column:
    """Build a predicate that selects a random ``fraction`` of the distinct IDs, rounded up."""
    key = random_sort_key([id_column], salt, seed)
    return key <= lit(exact_quantile(df.select(id_column).distinct(), key, fraction))


def holdout_except(
    df: DataFrame, is_train: Column, compare_on: Sequence[str]
) -> DataFrame:
    """Return the distinct ``compare_on`` values that do not appear in any training row.

    Equivalent to ``df EXCEPT training rows``, but needs one scan and no join, and partial
    aggregation combines duplicates before the shuffle. As in any grouping, null equals null and
    NaN equals NaN.
    """
    train_counts = df.groupBy(*compare_on).agg(count_if(is_train).alias("n_train"))
    return train_counts.filter(col("n_train") == 0).drop("n_train")


def split_by_time(
    df: DataFrame,
    train_fraction: float = TRAIN_RATE,
    buffer_hours: int = AVERAGE_HOURS - 1,
) -> DataFrame:
    """Add ``split`` from the ``hour`` index: the earliest ``train_fraction`` of rows is ``train``.

    The following hours are a ``buffer``, because their 8-hour values overlap training hours. The
    rest is ``holdout``, and rows with a null hour are ``unusable``.
    """
    hour = col("hour")
    cutoff = lit(exact_quantile(df, hour, train_fraction)).cast("long")
    split = (
        when(hour.isNull(), "unusable")
        .when(hour <= cutoff, "train")
        .when(hour <= cutoff + buffer_hours, "buffer")
        .otherwise("holdout")
    )
    return df.withColumn("split", split)

"""Build model features and labelled examples from readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from airgrade.functions.clock import has_valid_date_and_hour
from airgrade.layout import BAND_EDGES, FEATURES, READINGS
from airgrade.operators.cleaning import date_parts
from airgrade.operators.imputation import (
    Means,
    fill_constant,
    fill_with_means,
    fit_means,
)
from airgrade.operators.labelling import fill_and_label, with_bands
from airgrade.operators.sites import site_columns

LABELS = tuple(site_columns(["band"]))


def has_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a predicate that is true when all feature columns are non-null."""
    return reduce(and_, map(isnotnull, features))


def build_assembler(
    features: Sequence[str] = FEATURES, on_gap: str = "error"
) -> VectorAssembler:
    """Build a stage that assembles columns, unscaled and in order, into the ``features`` vector.

    ``on_gap`` controls null handling: raise an ``error``, ``skip`` the row or ``keep`` a NaN.
    """
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid=on_gap
    )


def assemble_features(
    df: DataFrame, features: Sequence[str] = FEATURES, on_gap: str = "error"
) -> DataFrame:
    """Add the ``features`` vector column; see :func:`build_assembler`."""
    return build_assembler(features, on_gap).transform(df)


def build_archive_examples(
    archive_df: DataFrame, means: Means | None = None
) -> tuple[DataFrame, Means]:
    """Impute and label archive rows with a valid date and hour.

    Returns the examples and the imputation means, which default to the archive's own.
    """
    means = means or fit_means(archive_df)
    labelled_df = fill_and_label(archive_df.filter(has_valid_date_and_hour()), means)
    examples_df = labelled_df.select(
        "row_id", "obs_date", *FEATURES, *LABELS, "stratum"
    )
    # No other feature can be null here, and filtering on the date parts would compute them twice.
    return examples_df.filter(has_features([*READINGS, *LABELS])), means


def build_observed_examples(
    cleaned_df: DataFrame, means: Means, edges: Sequence[float] = BAND_EDGES
) -> DataFrame:
    """Impute features and assign a band only where an 8-hour value was supplied."""
    imputed_df = fill_with_means(cleaned_df, {name: means[name] for name in READINGS})
    return with_bands(date_parts(fill_constant(imputed_df)), edges)

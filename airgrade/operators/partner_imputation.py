"""Regression imputation of a site's missing readings from its partner site.

Two linear regressions per pair, ``a`` on ``b`` and ``b`` on ``a``, are refitted alternately by
least squares, each on the other's latest estimates. Estimates are linear in the partner's value,
so each refit needs only a few moments of the observed values. The rows are aggregated once, all
iterations run on one row per pair, and the final coefficients are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    lit,
    var_pop,
    when,
)

from airgrade.functions.numbers import finite, ratio_or_zero
from airgrade.layout import READINGS, SITES
from airgrade.operators.joins import join_group_statistics
from airgrade.operators.sites import site_columns

ITERATIONS = 5
# Below this variance the partner has no predictive value, so the slope is set to zero.
MIN_VARIANCE = 1e-12

_PARTNERS = dict(zip(SITES, reversed(SITES)))


def _compute_moments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute moments separately for hours observed at both sites and at only one site."""
    has_both = col("co_a").isNotNull() & col("co_b").isNotNull()
    moments = {"n_both": count_if(has_both), "cov_both": covar_pop("co_a", "co_b")}
    for site in SITES:
        paired = when(has_both, col(f"co_{site}"))
        unpaired = when(~has_both, col(f"co_{site}"))
        moments |= {
            f"mean_both_{site}": avg(paired),
            f"var_both_{site}": var_pop(paired),
            f"n_alone_{site}": count(unpaired),
            f"mean_alone_{site}": avg(unpaired),
            f"var_alone_{site}": var_pop(unpaired),
        }
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        *[avg(f"co_{site}").alias(f"mean_{site}") for site in SITES],
        *[coalesce(moment, lit(0)).alias(name) for name, moment in moments.items()],
    )


def _init_regressions(moments: DataFrame) -> DataFrame:
    """Initialize to the mean with zero slope. ``blind`` is the estimate if both sites are null."""
    params = {}
    for site in SITES:
        mean = col(f"mean_{site}")
        params |= {
            f"intercept_{site}": mean,
            f"slope_{site}": lit(0.0),
            f"blind_{site}": mean,
        }
    return moments.withColumns(params)


def _predict_from_partner(site: str, partner_value: Column) -> Column:
    """Predict a site's value from its partner's, using the mean if the partner has no readings."""
    slope_term = coalesce(col(f"slope_{site}") * partner_value, lit(0.0))
    return col(f"intercept_{site}") + slope_term


def _refit_regression(site: str) -> dict[str, Column]:
    """Return ordered column updates that refit a site's regression on paired and unpaired hours."""
    partner = _PARTNERS[site]
    w_paired = ratio_or_zero(col("n_both"), col("n_both") + col(f"n_alone_{site}"))
    w_unpaired = 1 - w_paired
    y_paired = col(f"mean_both_{site}")
    y_unpaired = col(f"mean_alone_{site}")
    x_paired = col(f"mean_both_{partner}")
    x_unpaired = _predict_from_partner(partner, y_unpaired)
    partner_slope = col(f"slope_{partner}")
    cov_unpaired = partner_slope * col(f"var_alone_{site}")
    between_group = w_paired * w_unpaired * (x_paired - x_unpaired)
    variance = (
        w_paired * col(f"var_both_{partner}")
        + w_unpaired * partner_slope * cov_unpaired
        + between_group * (x_paired - x_unpaired)
    )
    covariance = (
        w_paired * col("cov_both")
        + w_unpaired * cov_unpaired
        + between_group * (y_paired - y_unpaired)
    )
    slope = when(variance >= MIN_VARIANCE, covariance / variance).otherwise(0.0)
    x_mean = coalesce(w_paired * x_paired + w_unpaired * x_unpaired, lit(0.0))
    return {
        f"slope_{site}": slope,
        f"intercept_{site}": col(f"mean_{site}") - col(f"slope_{site}") * x_mean,
        f"blind_{site}": _predict_from_partner(site, col(f"blind_{partner}")),
    }


def impute_from_partner(
    df: DataFrame, by: Sequence[str] = ("pair_id",), iterations: int = ITERATIONS
) -> DataFrame:
    """Impute missing ``co_a`` and ``co_b`` values and flag them in ``gap_a`` and ``gap_b``."""
    observed_df = df.withColumns({name: finite(name) for name in READINGS})
    params_df = _init_regressions(_compute_moments(observed_df, by))
    updates = [update for site in SITES for update in _refit_regression(site).items()]
    for name, value in updates * iterations:
        params_df = params_df.withColumn(name, value)
    params_df = params_df.select(
        *by, "n_rows", *site_columns(["intercept", "slope", "blind"])
    )

    missing_flags = {f"gap_{site}": isnull(f"co_{site}") for site in SITES}
    fill_exprs = {
        f"co_{site}": when(isnotnull(f"co_{site}"), col(f"co_{site}"))
        .when(
            isnotnull(f"co_{partner}"),
            _predict_from_partner(site, col(f"co_{partner}")),
        )
        .otherwise(col(f"blind_{site}"))
        for site, partner in _PARTNERS.items()
    }
    joined_df = join_group_statistics(observed_df, params_df, by)
    return joined_df.withColumns(missing_flags | fill_exprs).select(
        *df.columns, *missing_flags
    )

"""Reshaping of site pairs from wide format to one row per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from airgrade.functions.text import normalize_category
from airgrade.layout import SITES
from airgrade.operators.joins import broadcast_if_small


def site_columns(names: Sequence[str]) -> list[str]:
    """Expand names to their wide-format columns, e.g. ``co`` to ``co_a`` and ``co_b``."""
    return [f"{name}_{site}" for site in SITES for name in names]


def unpivot_sites(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each row to one row per ``site``, with ``id_cols`` and that site's ``value_cols``."""
    site_structs = [
        struct(
            lit(site).alias("site"), *[col(f"{c}_{site}").alias(c) for c in value_cols]
        )
        for site in SITES
    ]
    return df.select(*id_cols, inline(array(*site_structs)))


def with_setting(site_df: DataFrame, site_pairs: DataFrame) -> DataFrame:
    """Add each site's normalised ``setting``, defaulting to ``unknown`` if none is listed."""
    settings = unpivot_sites(site_pairs, ["pair_id"], ["setting"])
    joined_df = site_df.join(broadcast_if_small(settings), ["pair_id", "site"], "left")
    return joined_df.withColumn("setting", normalize_category(col("setting")))

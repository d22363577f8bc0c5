"""Consolidate readings from all four sources into one deduplicated hourly history per site."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import hour_index, is_valid_hour
from airgrade.functions.numbers import finite
from airgrade.layout import DEFAULT_FLAG, SITES
from airgrade.operators import series
from airgrade.operators.cleaning import (
    accepted,
    validate_export_lines,
    validate_staged_rows,
    invalid_datetime_reason,
    quarantined,
    with_outcome,
)
from airgrade.operators.sites import unpivot_sites, site_columns
from airgrade.operators.versions import SITE_KEY
from airgrade.sources.landing import export_lines
from airgrade.sources.lines import balanced_partition_settings
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import ScratchFolder, new_shared_path

# ID and delivery timestamp columns per source. On timestamp ties, later entries take precedence.
SOURCES = {
    "export": ("file_id", "received_at"),
    "archive": ("row_id", "loaded_at"),
    "staged": ("staged_id", "received_at"),
    "live": ("message_id", "arrived_at"),
}
_ORDER = ("delivered_at", "rank", "source_id", "line_no")
_VALUES = ("co", "flag", "co_8h")


def _load_validated_sources(
    spark: SparkSession, data_dir: str, out_dir: str, scratch: ScratchFolder
) -> dict[str, DataFrame]:
    """Load and validate each source, materializing the two text sources to avoid reparsing."""
    files, archive, staged, feed = (
        read_table(spark, data_dir, name)
        for name in ("export_files", "hourly_readings", "staged_rows", "live_readings")
    )
    raw_lines = export_lines(spark, data_dir, out_dir)
    with balanced_partition_settings(raw_lines):
        validated_lines = scratch.keep(validate_export_lines(raw_lines))
    obs_time = col("obs_time")
    archive = archive.withColumn("obs_time", when(is_valid_hour(obs_time), obs_time))
    derived_columns = {
        "obs_date": col("observed_at").cast("date"),
        "obs_time": F.hour("observed_at"),
        "co_8h": lit(None).cast("double"),
    }
    messages = feed.drop("note").distinct().withColumns(derived_columns)
    # Materialize the timestamps without file contents so Spark can size and broadcast them.
    arrival_times = scratch.keep(files.select("file_id", "received_at"))
    return {
        "export": validated_lines.join(arrival_times, "file_id"),
        "archive": with_outcome(archive, invalid_datetime_reason()),
        "staged": scratch.keep(validate_staged_rows(ensure_min_partitions(staged))),
        "live": with_outcome(
            messages,
            invalid_datetime_reason().when(~col("site").isin(*SITES), "bad_site"),
        ),
    }


def _with_origin(rows: DataFrame, source: str) -> DataFrame:
    """Add an ``origin`` struct that records each row's lineage and version precedence."""
    id_column, timestamp_column = SOURCES[source]
    origin = struct(
        col(timestamp_column).alias("delivered_at"),
        lit(list(SOURCES).index(source)).alias("rank"),
        lit(source).alias("source"),
        col(id_column).alias("source_id"),
        (col("line_no") if source == "export" else lit(None).cast("long")).alias(
            "line_no"
        ),
    )
    return rows.withColumn("origin", origin)


def _to_versions(rows: DataFrame) -> DataFrame:
    """Convert rows to version structs keyed by pair and hour.

    Wide rows populate ``both``; single-site rows populate the column named after their site.
    """
    sort_columns = [f"origin.{name}" for name in _ORDER]
    if "site" in rows.columns:
        version = struct(*sort_columns, *_VALUES)
        versions = [when(col("site") == site, version).alias(site) for site in SITES]
    else:
        versions = [struct(*sort_columns, *site_columns(_VALUES)).alias("both")]
    hour = hour_index("obs_date", col("obs_time")).alias("hour")
    return rows.select("pair_id", hour, *versions)


def _get_latest_versions(sources: Iterable[DataFrame]) -> DataFrame:
    """Return the latest version per site and hour. Wide rows are shuffled once for both sites."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    pair_hours = (
        reduce(union, map(_to_versions, sources))
        .groupBy("pair_id", "hour")
        .agg(
            *[F.max(name).alias(name) for name in ("both", *SITES)],
            *[
                (count("both") + count(site)).alias(f"n_versions_{site}")
                for site in SITES
            ],
        )
    )

    def get_latest(site: str) -> Column:
        site_values = [col(f"both.{name}_{site}").alias(name) for name in _VALUES]
        site_version = struct(*[f"both.{name}" for name in _ORDER], *site_values)
        return greatest(when(isnotnull("both"), site_version), site)

    resolved = pair_hours.withColumns(
        {f"winner_{site}": get_latest(site) for site in SITES}
    )
    site_hours = unpivot_sites(resolved, ["pair_id", "hour"], ["n_versions", "winner"])
    return site_hours.filter(col("n_versions") > 0).select(
        *SITE_KEY,
        "hour",
        "n_versions",
        lit(list(SOURCES))[col("winner.rank")].alias("source"),
        finite("winner.co").alias("co"),
        coalesce("winner.flag", lit(DEFAULT_FLAG)).alias("flag"),
        finite("winner.co_8h").alias("supplied_8h"),
    )


def consolidate_site_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge exports, archive, staged rows and feed into one reading and band per site and hour.

    The most recently delivered record replaces earlier versions in full. If it has no 8-hour value,
    a rolling average is computed from the deduplicated readings. The result is written to
    ``history``, and invalid rows are listed in ``quarantine``.
    """
    out_dir = out_dir or new_shared_path(spark, "history")
    with ScratchFolder(spark, "history") as scratch:
        sources = _load_validated_sources(spark, data_dir, out_dir, scratch)
        validated_dfs = [_with_origin(df, source) for source, df in sources.items()]
        quarantine_columns = [
            "origin.source",
            "origin.source_id",
            "origin.line_no",
            "reason",
        ]
        rejected = reduce(
            DataFrame.union,
            (quarantined(df).select(quarantine_columns) for df in validated_dfs),
        )
        publish(rejected, f"{out_dir}/quarantine")

        latest_versions = _get_latest_versions(map(accepted, validated_dfs))
        co_8h = coalesce("supplied_8h", "co_8h")
        history = series.with_hour_at(
            series.rolling_average(latest_versions),
            "n_versions",
            "source",
            "co",
            "flag",
            isnotnull("supplied_8h").alias("supplied"),
            co_8h.alias("co_8h"),
            risk_band(co_8h).alias("band"),
        )
        return publish(history, f"{out_dir}/history")

"""Data quality jobs that check the input for truncation, implausible readings and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from airgrade.functions.bands import risk_band
from airgrade.functions.clock import hour_index, hour_start
from airgrade.layout import FIELDS, FIRST_DATA_LINE, LAST_DATA_LINE, MEASURES
from airgrade.operators import series
from airgrade.operators.cleaning import (
    accepted,
    validate_all_export_lines,
    clean_fields,
    outside,
)
from airgrade.operators.drift import compare_distributions
from airgrade.operators.screening import VALID, screen_readings
from airgrade.operators.versions import SITE_KEY, get_latest_site_hours
from airgrade.sources.landing import export_lines
from airgrade.sources.lines import balanced_partition_settings
from airgrade.sources.store import publish
from airgrade.sources.tables import read_table, ensure_min_partitions
from airgrade.sources.workspace import ScratchFolder, new_shared_path


def audit_export_range(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the valid lines in each export that fall outside the fixed line range.

    ``n_lost_hours`` counts the excluded hours that no export for the same pair has inside the
    range. The report is written to ``range_audit``.
    """
    out_dir = out_dir or new_shared_path(spark, "range-audit")
    raw_lines = export_lines(spark, data_dir, out_dir)
    validated = validate_all_export_lines(raw_lines)
    hour = when(isnull("reason"), hour_index("obs_date", col("obs_time"))).alias("hour")
    before_range = col("line_no") < FIRST_DATA_LINE
    after_range = col("line_no") > LAST_DATA_LINE
    excluded_hour = when(before_range | after_range, col("hour"))
    with ScratchFolder(spark, "range-audit") as scratch, balanced_partition_settings(
        raw_lines
    ):
        lines = scratch.keep(
            validated.select("file_id", "line_no", "pair_id", hour, "outcome")
        )
        counts = lines.groupBy("file_id").agg(
            count_if(before_range).alias("n_before"),
            count_if(~before_range & ~after_range).alias("n_inside"),
            count_if(after_range).alias("n_after"),
            count(excluded_hour).alias("n_cut_off"),
            hour_start(F.min(excluded_hour)).alias("first_cut_at"),
            hour_start(F.max(excluded_hour)).alias("last_cut_at"),
        )
        loaded_hours = accepted(lines).select("pair_id", "hour").distinct()
        lost_lines = (
            outside(lines)
            .dropna(subset="hour")
            .join(loaded_hours, ["pair_id", "hour"], "left_anti")
        )
        lost_counts = lost_lines.groupBy("file_id").agg(
            count_distinct("hour").alias("n_lost_hours")
        )
        files = read_table(spark, data_dir, "export_files").select("file_id")
        report = (
            files.join(counts, "file_id", "left")
            .join(lost_counts, "file_id", "left")
            .fillna(0)
        )
        return publish(report, f"{out_dir}/range_audit")


def screen_and_reband(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine implausible readings, recompute 8-hour averages without them and compare bands.

    Writes ``screened``, ``quarantine`` (the rejected readings) and ``band_changes`` (hour counts
    by supplied and recomputed band).
    """
    out_dir = out_dir or new_shared_path(spark, "screening")
    archive = read_table(spark, data_dir, "hourly_readings")
    hours = get_latest_site_hours(archive, ["co", "co_8h", "flag"])
    recomputed = screen_readings(
        hours.withColumn("supplied_band", risk_band(col("co_8h")))
    )
    band = risk_band(col("co_8h")).alias("band")
    columns = ["co", "status", "n_valid", "co_8h", band, "supplied_band"]
    screened = publish(series.with_hour_at(recomputed, *columns), f"{out_dir}/screened")

    quarantined = screened.filter(isnotnull("co") & (col("status") != VALID))
    publish(
        quarantined.select(*SITE_KEY, "hour_at", "co", "status"),
        f"{out_dir}/quarantine",
    )
    changes = screened.groupBy("supplied_band", "band").agg(count("*").alias("n"))
    publish(changes, f"{out_dir}/band_changes")
    return screened.drop("co")


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift between staged and archived values per network and measure."""
    staged = read_table(spark, data_dir, "staged_rows").select("network_id", *FIELDS)
    datasets = {
        "archive": read_table(spark, data_dir, "hourly_readings"),
        "staged": clean_fields(ensure_min_partitions(staged)),
    }
    unpivoted = {
        name: df.unpivot("network_id", list(MEASURES), "measure", "value")
        for name, df in datasets.items()
    }
    return compare_distributions(unpivoted, ["network_id", "measure"])

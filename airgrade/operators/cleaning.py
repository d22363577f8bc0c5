"""Parse text fields into typed columns and flag invalid rows for quarantine.

A *checked* DataFrame holds both valid and invalid rows, distinguished by ``outcome``. Writing it
partitioned by that column produces the clean table and its quarantine in one pass and one commit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    day,
    isnull,
    lit,
    month,
    struct,
    trim,
    when,
    year,
)

from airgrade.functions.clock import extract_date_token, parse_date, parse_hour
from airgrade.functions.numbers import sentinel_to_null, to_code, to_measure
from airgrade.functions.text import to_note
from airgrade.layout import (
    FIELDS,
    FLAGS,
    MEASURES,
    NOTES,
    SPREADSHEET_ERRORS,
    ExportLayout,
)
from airgrade.operators.parsing import export_fields, in_line_range

OUTCOME_PARTITION_COLUMNS = ("outcome",)
_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"
_OUT_OF_RANGE = "outside"


def clean_fields(
    raw_df: DataFrame, sentinels: Sequence[str] = SPREADSHEET_ERRORS
) -> DataFrame:
    """Parse the ten text fields. Invalid values and ``sentinels`` become null; all rows are kept."""
    return raw_df.withColumns(
        {
            "obs_date": parse_date(extract_date_token(col("obs_date"))),
            "obs_time": parse_hour(col("obs_time")),
            **{
                name: to_measure(sentinel_to_null(trim(name), sentinels))
                for name in MEASURES
            },
            **{name: to_code(col(name)) for name in FLAGS},
            **{name: to_note(col(name)) for name in NOTES},
        }
    )


def date_parts(df: DataFrame, column: str = "obs_date") -> DataFrame:
    """Add the ``day``, ``month`` and ``year`` of a date column."""
    return df.withColumns(
        {"day": day(column), "month": month(column), "year": year(column)}
    )


def with_outcome(df: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` and ``outcome``: quarantined if the reason is non-null, otherwise accepted."""
    outcome = when(col("reason").isNull(), _ACCEPTED).otherwise(_QUARANTINED)
    return df.withColumn("reason", reason).withColumn("outcome", outcome)


def accepted(checked: DataFrame) -> DataFrame:
    """Return the accepted rows of a checked DataFrame."""
    return checked.filter(col("outcome") == _ACCEPTED).drop("outcome", "reason", "raw")


def quarantined(checked: DataFrame) -> DataFrame:
    """Return the quarantined rows of a checked DataFrame, with their ``reason``."""
    return checked.filter(col("outcome") == _QUARANTINED).drop("outcome")


def outside(checked: DataFrame) -> DataFrame:
    """Return the lines that :func:`validate_all_export_lines` marked as outside the data range."""
    return checked.filter(col("outcome") == _OUT_OF_RANGE).drop("outcome")


def outcome_counts(checked: DataFrame) -> DataFrame:
    """Count all rows (``n``) and valid rows (``n_usable``) per ``outcome``."""
    valid_count = count_if(isnull("reason")).alias("n_usable")
    return checked.groupBy("outcome").agg(count("*").alias("n"), valid_count)


def invalid_datetime_reason() -> Column:
    """Return the quarantine reason if the parsed date or hour is missing, otherwise null."""
    return when(isnull("obs_date"), "bad_date").when(isnull("obs_time"), "bad_hour")


def _raw_if_quarantined(raw_column: str) -> Column:
    return when(col("reason").isNotNull(), col(raw_column)).alias("raw")


def validate_export_lines(
    lines_df: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Clean and validate export data lines. Quarantined lines keep their original text in ``raw``.

    The ``reason`` is the first of ``empty``, ``field_count``, ``bad_date`` and ``bad_hour`` that
    applies. An invalid measure, flag or note becomes null and does not quarantine the row.
    """
    reason = (
        when(btrim("line", lit(", ")) == "", "empty")
        .when(~col("complete"), "field_count")
        .otherwise(invalid_datetime_reason())
    )
    fields_df = export_fields(lines_df, layout.first_line, layout.last_line)
    checked = with_outcome(clean_fields(fields_df, layout.markers), reason)
    lineage_columns = ["file_id", "line_no", "network_id", "pair_id"]
    return checked.select(
        *lineage_columns, *FIELDS, _raw_if_quarantined("line"), "reason", "outcome"
    )


def validate_all_export_lines(
    lines_df: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Like :func:`validate_export_lines`, but keep out-of-range lines with the outcome ``outside``.

    Their ``reason`` is null if they would have been accepted inside the range.
    """
    checked = validate_export_lines(lines_df, ExportLayout(0, None, layout.markers))
    is_data = in_line_range(layout.first_line, layout.last_line)
    return checked.withColumn(
        "outcome", when(is_data, col("outcome")).otherwise(_OUT_OF_RANGE)
    )


def validate_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Clean staged rows. Quarantine those without a date or hour, keeping their fields in ``raw``."""
    cleaned_df = clean_fields(staged_df.withColumn("raw", struct(*FIELDS)))
    return with_outcome(cleaned_df, invalid_datetime_reason()).withColumn(
        "raw", _raw_if_quarantined("raw")
    )

"""Parsing of numbered CSV lines into named string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, lit, nullif, size

from airgrade.functions.text import csv_fields
from airgrade.layout import FIELDS, FIRST_DATA_LINE, LAST_DATA_LINE


def in_line_range(first: int, last: int | None) -> Column:
    """Check whether ``line_no`` is in ``[first, last]``; ``last=None`` means no upper bound."""
    return (
        col("line_no") >= first if last is None else col("line_no").between(first, last)
    )


def slice_lines(
    lines: DataFrame, first: int = FIRST_DATA_LINE, last: int | None = LAST_DATA_LINE
) -> DataFrame:
    """Return the data section of each file: lines ``first`` to ``last``, inclusive."""
    return lines.filter(in_line_range(first, last))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into a ``fields`` array and add its length ``n_fields``."""
    # The generator blocks predicate pushdown, so later filters cannot make Spark re-parse a line.
    fields = explode(array(csv_fields(col("line"))))
    return lines.withColumn("fields", fields).withColumn("n_fields", size("fields"))


def rename_positional(df: DataFrame, names: Sequence[str] = FIELDS) -> DataFrame:
    """Replace ``fields`` with one string column per name, converting empty fields to null.

    ``complete`` indicates whether the line has exactly one field per name.
    """
    columns = {name: nullif(get("fields", i), lit("")) for i, name in enumerate(names)}
    return df.withColumns({**columns, "complete": col("n_fields") == len(names)}).drop(
        "fields"
    )


def export_fields(
    lines: DataFrame, first: int = FIRST_DATA_LINE, last: int | None = LAST_DATA_LINE
) -> DataFrame:
    """Parse the data lines of export files into their ten string columns."""
    return rename_positional(parse_csv_lines(slice_lines(lines, first, last)))

"""Type inference and profiling for raw string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, trim, when

from airgrade.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT, is_number

# From narrowest to widest: each type holds every value of those before it.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def _narrowest_type(value: Column) -> Column:
    """Return the index of the narrowest type that fits a trimmed value, or null if it is blank."""
    type_index = TYPE_WIDENING_ORDER.index
    integer_type_index = (
        when(value.try_cast("int").isNotNull(), type_index("int"))
        .when(value.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return (
        when(value.rlike(INTEGER_TEXT), integer_type_index)
        .when(
            value.rlike(DECIMAL_TEXT) | value.isin("NaN", "Infinity"),
            type_index("double"),
        )
        .when(value != "", type_index("string"))
    )


def _tokens(
    raw_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    unpivoted_df = raw_df.unpivot(list(keep), list(columns), "field", "token")
    return unpivoted_df.withColumn("token", trim("token"))


def infer_types(
    raw_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Find the ``inferred_type`` fitting all ``n_values`` non-blank values per group and ``field``.

    A field is inferred as string if it has any non-numeric value or no values at all.
    """
    widest_type = get(lit(list(TYPE_WIDENING_ORDER)), F.max("step"))
    return (
        _tokens(raw_df, columns, by)
        .withColumn("step", _narrowest_type(col("token")))
        .groupBy(*by, "field")
        .agg(
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count("step").alias("n_values"),
        )
    )


def find_non_numeric_tokens(
    raw_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return ``field``, ``token`` and the ``keep`` columns per non-blank, non-numeric value."""
    token = col("token")
    return _tokens(raw_df, columns, keep).filter((token != "") & ~is_number(token))

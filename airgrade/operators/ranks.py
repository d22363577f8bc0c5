"""Exact order statistics without a global sort."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from airgrade.sources.workspace import cached

_BITS_PER_PASS = 14


def exact_quantile(df: DataFrame, value: Column, quantile: float) -> int | None:
    """Return the smallest integer ``value`` whose cumulative fraction is at least ``quantile``.

    Each pass collects a histogram of up to about 16,000 buckets and narrows the search to the
    bucket containing the target rank, so even 64-bit values need at most five passes regardless
    of row count. Nulls are ignored, and the result is None if there are no values.
    """
    value_col = col("point")
    counts = df.groupBy(value.cast("long").alias("point")).count().dropna()
    aggs = [
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.sum("count").alias("n"),
    ]
    with cached(counts):
        low, high, total = counts.agg(*aggs).first()
        if total is None:
            return None
        rank = math.ceil(Fraction(str(quantile)) * total)
        while low < high:
            shift = max((high - low).bit_length() - _BITS_PER_PASS, 0)
            buckets = counts.filter(value_col.between(low, high)).groupBy(
                shiftright(value_col, shift)
            )
            for _, low, high, n in sorted(buckets.agg(*aggs).collect()):
                if rank <= n:
                    break
                rank -= n
    return low

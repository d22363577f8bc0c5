"""Partition and cache training data for the repeated passes needed to fit a forest."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from airgrade.layout import FEATURES
from airgrade.sources.workspace import ScratchFolder, cached

# Each task sends a histogram per open tree node, so it needs enough rows to amortize that cost.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
# MLlib's per-row objects take a few hundred MB at this size; larger inputs are fitted from counts.
MAX_UNCOUNTED_ROWS = 500_000


def _task_count(spark: SparkSession, n_rows: int) -> int:
    target_tasks = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(target_tasks, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1)


@contextmanager
def training_set(
    rows: DataFrame,
    keep: Sequence[str],
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
) -> Iterator[DataFrame]:
    """Cache the ``features`` and ``keep`` columns, evenly partitioned and deterministically sorted.

    This ensures a partition recomputed after executor loss draws the same bootstrap sample.
    Rows are hash-partitioned on all columns, including ids, to avoid skew from identical readings.
    Sorting by feature sends adjacent rows down the same branches, which is faster.
    Inputs above ``MAX_UNCOUNTED_ROWS`` are not repartitioned or cached: a fit scans them only twice,
    which is cheaper than caching. Pass ``n_rows``, if known, to skip the initial count.
    """
    columns = [*features, *keep]
    n_rows = rows.count() if n_rows is None else n_rows
    if n_rows > MAX_UNCOUNTED_ROWS:
        yield rows.select(*columns)
        return
    hashed_df = rows.select(*columns, xxhash64(*rows.columns).alias("place"))
    partitioned_df = hashed_df.repartition(
        _task_count(rows.sparkSession, n_rows), "place"
    )
    with cached(
        partitioned_df.drop("place").sortWithinPartitions(columns)
    ) as cached_df:
        cached_df.count()
        yield cached_df


@contextmanager
def shared_training_set(
    rows: DataFrame, keep: Sequence[str], features: Sequence[str] = FEATURES
) -> Iterator[DataFrame]:
    """Yield a :func:`training_set` for reuse across fits.

    Large inputs are materialized to scratch storage to avoid recomputation.
    """
    n_rows = rows.count()
    with training_set(rows, keep, features, n_rows) as train_df:
        if n_rows <= MAX_UNCOUNTED_ROWS:
            yield train_df
            return
        with ScratchFolder(rows.sparkSession, "training-set") as scratch:
            yield scratch.keep(train_df)


def get_nonempty_label_columns(train: DataFrame, labels: Sequence[str]) -> list[str]:
    """Return the label columns that have at least one non-null value."""
    counts = train.agg(*map(F.count, labels)).first()
    return [label for label, count in zip(labels, counts) if count]

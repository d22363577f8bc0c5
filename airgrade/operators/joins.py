"""Joins that avoid shuffling the large side by broadcasting the other if its row count is small."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct

from airgrade.sources.workspace import cached, materialize

# Statistics are a few numbers per group, so this caps the broadcast at tens of megabytes.
MAX_BROADCAST_GROUPS = 250_000
# The same size bound applies to this many keys of one or two numeric columns.
BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys_df: DataFrame, max_rows: int = BROADCAST_KEYS) -> DataFrame:
    """Count a materialized or cached key table and add a broadcast hint if it is small enough."""
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


@contextmanager
def new_rows(rows: DataFrame, known: DataFrame, key: str) -> Iterator[DataFrame | None]:
    """Yield the rows whose numeric ``key`` is not in ``known``, or None if there are none.

    The anti-join runs on the keys alone. The range of new keys is then pushed down to the scan,
    so downstream transformations process only the new rows.
    """
    with cached(rows.select(key).join(known, key, "left_anti")) as new_keys:
        min_key, max_key = new_keys.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            yield None
        else:
            in_range_df = rows.filter(col(key).between(min_key, max_key))
            yield in_range_df.join(broadcast_if_small(new_keys), key, "left_semi")


def join_group_statistics(
    rows: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left-join one row of statistics per group; ``stats_df.n_rows`` gives each group's size.

    The groups are counted first and broadcast if there are few enough, avoiding a shuffle.
    Otherwise only the largest are broadcast to limit skew: no key in the remaining shuffle join
    holds more than ``1 / broadcast_limit`` of the rows. The join is null-safe.
    """
    join_key = struct(*keys).alias("group")
    stat_columns = [name for name in stats_df.columns if name not in keys]
    lookup_df = materialize(stats_df.select(join_key, *stat_columns))
    keyed_df = rows.select(join_key, "*")
    if lookup_df.count() <= broadcast_limit:
        return keyed_df.join(broadcast(lookup_df.drop("n_rows")), "group", "left").drop(
            "group"
        )
    hot_groups = (
        lookup_df.orderBy(desc("n_rows"), "group").limit(broadcast_limit).drop("n_rows")
    )
    hot_df = keyed_df.join(broadcast(hot_groups), "group")
    remaining_df = keyed_df.join(
        broadcast(hot_groups.select("group")), "group", "left_anti"
    )
    joined_df = hot_df.unionByName(
        remaining_df.join(lookup_df.drop("n_rows"), "group", "left")
    )
    return joined_df.drop("group")

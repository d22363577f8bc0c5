"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import importlib.util
import math
import uuid
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrade.sources import store
from airgrade.sources.tables import SCHEMAS


def write_table(data_dir, name, rows):
    """Append tuples to an input table as one file, atomically so streams see no partial write."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def connect_duckdb(data_dir, **dataframes):
    """Return a DuckDB connection with the input tables and the given DataFrames as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def run_query(data_dir, sql, **dataframes):
    """Run a DuckDB query and return its rows; see :func:`connect_duckdb`."""
    return connect_duckdb(data_dir, **dataframes).execute(sql).fetchall()


def get_reference_sql(job):
    """Return a job's reference query from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def _order(row):
    def value_sort_key(value):
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _same(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-10, abs_tol=1e-11)
    return one == other


def assert_rows(df, expected):
    """Assert that the DataFrame has the expected rows, in any order and within float tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns and rows as a DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows(df, cursor.fetchall())


def assert_beats_majority_baseline(scored_df):
    """Assert that accuracy exceeds the majority-class baseline for both sites, a and b."""
    by_site = group_rows(
        scored_df.select("site", "label", "prediction").collect(), lambda row: row.site
    )
    for site in "ab":
        [(_, majority_count)] = Counter(row.label for row in by_site[site]).most_common(
            1
        )
        assert (
            sum(row.label == row.prediction for row in by_site[site]) > majority_count
        )


def get_risk_band(value):
    """Return the risk band of a finite value."""
    return sum(value > edge for edge in (0.2, 0.4, 0.6))


def group_rows(rows, key):
    """Group rows into lists by ``key(row)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@contextmanager
def stopped_before_commit(table, after=0):
    """Inject a failure between writing and committing ``table`` and expect the block to raise.

    The first ``after`` commits to the table succeed.
    """
    commit, attempted_paths = store.touch, []

    def fail_or_commit(spark, path):
        if f"/{table}/" in path:
            attempted_paths.append(path)
            if len(attempted_paths) > after:
                raise InterruptedError("planned stop")
        commit(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(store, "touch", fail_or_commit)
        yield


@contextmanager
def losing_first_attempts(spark):
    """Fail the first attempt of every ``mapInArrow`` task after its side effects complete."""
    map_in_arrow = DataFrame.mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, func, schema):
        def run_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("planned loss")
            retries.add(1)

        return map_in_arrow(df, run_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
        yield
    assert retries.value, "No task was tried again."


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)

"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from airgrade.llm.batches import arrow_schema
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept score label labels spans size digest bucket count group key id stratum text_hash "
    "n_words carried row component_id own matches ids"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "ünï cödé 漢字 🙂",
    "nul\x00byte",
    "a " * 3000,
]


def to_arrow_table(rows, schema):
    target_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(target_schema.names, row)) for row in rows], target_schema
    )


def table(spark, name, rows, partitions=3):
    """Build an input DataFrame, padding short rows with nulls and adding conflicting columns."""
    arrow_table = to_arrow_table(list(rows), SCHEMAS[name])
    for column in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(partitions)


def documents(spark, texts):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def write_tables(data_dir, **rows_by_table):
    """Write all four tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def prose(seed, n_words, letters="abcdefghijklmnopqrstuvwxyz"):
    """Generate reproducible random words. Different seeds share words only by chance."""
    rng = random.Random(str(seed))
    words = (rng.choices(letters, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def non_space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def assert_equals_sql(df, data_dir, sql):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert_rows(df, cursor.fetchall())

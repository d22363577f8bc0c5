"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrade.llm.arrays import balanced_slices

# Intermediate arrays use roughly 20x the memory of the input text.
BATCH_BYTES = 2 << 20


def text_as_utf8(col_name: str = "text") -> Column:
    """Cast a column to UTF-8 bytes aliased as ``text``, treating null as empty."""
    return coalesce(col(col_name).cast("binary"), lit(b"")).alias("text")


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists in ``schema`` order."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def release_memory() -> None:
    """Release freed memory to the OS so reused Python workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size is at most ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > limit:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
        if batch.nbytes >= limit:
            yield batch
        else:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column sequences in ``schema`` order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (to_batch(columns, output_schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, list[bytes]], Sequence],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Call ``func(batch, texts)`` on batches containing about ``batch_bytes`` of text.

    Expects the ``text`` column from ``text_as_utf8``. Texts are never split, so task memory is
    bounded by ``batch_bytes`` and the longest text.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _coalesce_batches(batches, batch_bytes):
            for span in balanced_slices(
                pc.binary_length(batch["text"]).to_numpy(), batch_bytes
            ):
                sub_batch = batch[span]
                yield func(sub_batch, sub_batch["text"].to_pylist())

    return map_partitions(df, process_partition, schema)

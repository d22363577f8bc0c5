"""Executor-side aggregation of rows into *cells*: row counts per combination of bins and label.

A cell array has one column per cell: its codes bit-packed into 64-bit words, then its row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# With Spark's default Arrow batch size, a task aggregates two million rows at a time.
_BATCHES_AT_ONCE = 200
_SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


def aggregate_cells(cells: np.ndarray) -> np.ndarray:
    """Sort cells by key and merge duplicates, summing their counts."""
    cells = cells.take(
        cells[0].argsort() if len(cells) == 2 else np.lexsort(cells[:-1]), axis=1
    )
    starts = np.flatnonzero(np.diff(cells[:-1], prepend=-1).any(axis=0))
    return np.vstack(
        [cells[:-1].take(starts, axis=1), np.add.reduceat(cells[-1], starts)]
    )


class Binning(NamedTuple):
    """Per-feature bin ``thresholds`` and the number of ``bits`` used to encode a bin or label."""

    thresholds: Sequence[Sequence[float]]
    bits: int

    def _places(self) -> list[tuple[int, int]]:
        """Return the word index and bit offset of each feature's bin, followed by the label's."""
        slots = (
            divmod(index, 63 // self.bits) for index in range(len(self.thresholds) + 1)
        )
        return [(word, slot * self.bits) for word, slot in slots]

    def _blank(self, n_cells: int) -> np.ndarray:
        last_word, _ = self._places()[-1]
        return np.zeros((last_word + 2, n_cells), "<i8")

    def _one_cell_per_row(self, batch: pa.RecordBatch) -> np.ndarray:
        *features, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if any(np.isnan(values).any() for values in features):
            raise ValueError("A feature is null or NaN.")
        codes = [
            *map(np.searchsorted, self.thresholds, features),
            labels.astype(np.int64),
        ]
        cells = self._blank(len(batch))
        for (word, shift), code in zip(self._places(), codes, strict=True):
            cells[word] |= code << shift
        cells[-1] = 1
        return cells

    def tally(
        self, batches: Iterable[pa.RecordBatch], n_partitions: int
    ) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate rows of features and label into ``cells``, hash-partitioned by ``part``."""
        for cell_arrays in batched(
            map(self._one_cell_per_row, batches), _BATCHES_AT_ONCE
        ):
            cells = aggregate_cells(np.hstack(cell_arrays))
            hashes = np.uint64(0)
            for word in cells[:-1].view(np.uint64):
                hashes = (hashes ^ word) * _SCRAMBLE >> 32
            cell_partitions = (hashes % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            ends = np.bincount(cell_partitions).cumsum()[:-1]
            chunks = np.hsplit(
                cells.take(cell_partitions.argsort(kind="stable"), axis=1), ends
            )
            partition_ids = np.arange(len(chunks), dtype=np.int32)
            yield pa.record_batch(
                {"part": partition_ids, "cells": [chunk.tobytes() for chunk in chunks]}
            )

    def combine(self, chunks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge partial counts from :meth:`tally`; return each cell's bins, label and row count."""
        empty = self._blank(0)
        cell_arrays = [
            np.frombuffer(chunk, "<i8").reshape(len(empty), -1) for chunk in chunks
        ]
        cells = aggregate_cells(np.hstack([empty, *cell_arrays]))
        mask = 2**self.bits - 1
        dtype = np.min_scalar_type(mask)
        codes = [
            (cells[word] >> shift & mask).astype(dtype)
            for word, shift in self._places()
        ]
        return np.column_stack(codes), cells[-1]

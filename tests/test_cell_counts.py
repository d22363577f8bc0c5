"""Tests for aggregating synthetic rows into cell counts, compared with a naive count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airgrade.models import cell_counts
from airgrade.models.cell_counts import Binning


@pytest.mark.parametrize(
    ("n_features", "bits", "n_parts"), [(1, 2, 300), (3, 5, 4), (9, 9, 4)]
)
def test_each_cell_is_fully_counted_in_one_partition(
    monkeypatch, n_features, bits, n_parts
):
    monkeypatch.setattr(cell_counts, "_BATCHES_AT_ONCE", 2)
    rows = np.random.default_rng(2).integers(0, 3, (3000, n_features + 1))
    table = pa.table({str(k): column.astype(float) for k, column in enumerate(rows.T)})
    # Values on a threshold fall in the lower bin, so each value equals its bin index.
    binning = Binning([[0.0, 1.0]] * n_features, bits)
    partial_counts = pa.Table.from_batches(
        binning.tally(table.to_batches(500), n_parts)
    ).to_pylist()
    actual = []
    for partition_id in range(n_parts):
        partition_cells = [
            record["cells"]
            for record in partial_counts
            if record["part"] == partition_id
        ]
        codes, counts = binning.combine(partition_cells)
        assert np.array_equal(codes, binning.combine(reversed(partition_cells))[0])
        actual += zip(map(tuple, codes.tolist()), counts.tolist())
    assert sorted(actual) == sorted(Counter(map(tuple, rows.tolist())).items())


@pytest.mark.parametrize("gap", [None, np.nan])
def test_rejects_missing_values(gap):
    batch = pa.record_batch({"co": [0.1, gap], "label": [0.0, 1.0]})
    with pytest.raises(ValueError, match="null or NaN"):
        list(Binning([[0.5]], 5).tally([batch], 1))

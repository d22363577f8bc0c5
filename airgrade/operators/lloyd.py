"""Lloyd's algorithm for one-dimensional k-means, with a caller-supplied aggregation step."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

# Maps band edges to the count and sum of values in each band. All arrays have one row per group.
BandAggregator = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _midpoints(centroids: np.ndarray) -> np.ndarray:
    """Return midpoints to 9 decimals, rounding to 12 first so float error cannot break ties."""
    midpoints = (centroids[:, :-1] + centroids[:, 1:]) / 2
    return (
        np.sign(midpoints)
        * np.floor(np.rint(np.abs(midpoints) * 1e12) / 1e3 + 0.5)
        / 1e9
    )


def run_lloyd_iterations(
    groups: Sequence[int],
    aggregate: BandAggregator,
    init_centroids: Sequence[float],
    iterations: int,
) -> pd.DataFrame:
    """Repeatedly set band edges to centroid midpoints and update each centroid to its band's mean.

    An empty band keeps its centroid. Iteration stops early once the edges have converged.
    """
    centroids = np.tile(np.asarray(init_centroids, float), (len(groups), 1))
    for _ in range(iterations):
        edges = _midpoints(centroids)
        counts, sums = aggregate(edges)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
        if np.array_equal(_midpoints(centroids), edges):
            break
    return pd.DataFrame(
        {
            "group": np.repeat(groups, len(init_centroids)),
            "band": np.tile(np.arange(len(init_centroids)), len(groups)),
            "upper_edge": np.pad(
                edges, [(0, 0), (0, 1)], constant_values=np.nan
            ).ravel(),
            "n": counts.astype(np.int64).ravel(),
            "centre": centroids.ravel(),
        }
    )

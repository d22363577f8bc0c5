"""Check that lookup-table bootstrap samples follow a Poisson distribution, including the tails."""

from __future__ import annotations

import math

import numpy as np

from airgrade.models import tree_levels


def test_samples_follow_poisson_distribution():
    means = [1, 2, 17, 100, 101, 400]
    rng = np.random.default_rng(3)
    all_samples = tree_levels._sample_poisson(
        rng, np.tile(means, 20_000), 50, tree_levels._build_poisson_tables()
    )
    for index, mean in enumerate(means):
        samples = all_samples[:, index :: len(means)]
        pmf = [
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(600)
        ]
        expected = samples.size * np.array(pmf)
        observed = np.bincount(samples.ravel(), minlength=600)
        assert (abs(observed - expected) <= 5 * np.sqrt(expected) + 2).all()
        assert abs(np.corrcoef(samples[0], samples[1])[0, 1]) < 0.04

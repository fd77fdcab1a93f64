"""Tests for feature binning in tree models."""

import tracemalloc

import numpy as np

from scoreloom.operators.models.splitting import MAX_BINS, binned


def test_binning_matches_searchsorted_with_bounded_peak_memory():
    rng = np.random.default_rng(1)
    features = rng.choice(
        [*range(-20, 20), -0.0, 0.5, np.nan, np.inf, -np.inf], (200_001, 5)
    )
    thresholds = np.sort(rng.integers(-15, 15, (5, MAX_BINS - 1))).astype(float)
    tracemalloc.start()
    try:
        actual = binned(features, thresholds)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        actual.T, [np.searchsorted(*pair) for pair in zip(thresholds, features.T)]
    )
    assert actual.dtype == np.uint8 and peak_bytes < features.nbytes / 2
    assert binned(features[:0], thresholds).shape == (0, 5)

"""Tests for the weather service's update cycle and lookups, and for long-term trends."""

import shutil
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from freshet.operators.slopes import median_slope
from freshet.plans import DEFAULT_AS_OF

TODAY = DEFAULT_AS_OF.date()


def test_median_slope_of_long_series_matches_all_pairs_result():
    rng = np.random.default_rng(1)
    days = np.arange(3000)
    sparse_rainfall = rng.exponential(3, len(days)) * (rng.random(len(days)) < 0.3)
    seasonal_series = np.sin(days / 58) + days / 1e4 + rng.normal(size=len(days))
    for means in (seasonal_series, sparse_rainfall, days * 0.1):
        expected = median_slope(days, means, at_once=len(days) ** 2)
        assert median_slope(days, means) == pytest.approx(expected, rel=1e-12, abs=0)


@pytest.mark.parametrize("at_once", [1, 20, 10**6])
def test_median_slope_is_exact_for_any_memory_limit(at_once):
    rng = np.random.default_rng(0)
    for num_points in range(2, 40):
        days = np.sort(rng.choice(60, num_points, replace=False))
        means = rng.integers(0, rng.choice([1, 3, 1000]), num_points).astype(float)
        pairs = combinations(zip(days, means), 2)
        expected = median((y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in pairs)
        assert median_slope(days, means, at_once) == expected


def test_median_slope_is_robust_to_outlier():
    assert median_slope(np.arange(7), np.array([10, 11, 12, 13, 14, 15, 655.3])) == 1
    assert median_slope(np.array([3]), np.array([1.0])) is None

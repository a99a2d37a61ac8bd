"""Test exact quartiles and iterative outlier trimming against Python reference implementations."""

import math
import random
import statistics

import pytest

from flatmart.operators.distributions import (
    SLICE,
    exact_quartiles,
    sliced_histogram,
    trailing_medians,
)
from flatmart.operators.trimming import trim_high_outliers
from tests.helpers import assert_rows_equal, table


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(4)
    return {
        "large": [rng.lognormvariate(12, 1) for _ in range(3000)],
        "ties": [float(round(rng.expovariate(0.2))) for _ in range(1000)],
        "far from zero": [1e9 + round(rng.expovariate(0.1)) for _ in range(200)],
        "doubling": [2.0**power for power in range(40)],
        "spike": [100.0] * 8 + [1000.0],
        "negative": [-4.0, -3.0, -2.0, -1.0],
        "equal": [0.1] * 30,
        "single": [7.0],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return table(
        spark, [*rows, ("no values", None), (None, 5.0)], "key string, value double"
    )


def expected_trim_stats(values: list[float], threshold: float) -> tuple:
    inliers, iterations = values, 0
    while len(inliers) > 1:
        upper_bound = statistics.mean(inliers) + threshold * statistics.stdev(inliers)
        if max(inliers) <= upper_bound:
            break
        inliers, iterations = [
            value for value in inliers if value <= upper_bound
        ], iterations + 1
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        iterations,
        len(inliers),
        len(values) - len(inliers),
        statistics.mean(inliers),
        stddev,
        max(inliers),
    )


def test_quartiles_use_nearest_rank(values, groups):
    expected = [(None, 1, 5.0, 5.0, 5.0, 5.0, 5.0)]
    for key, group_values in groups.items():
        quartiles = [
            sorted(group_values)[math.ceil(k * len(group_values) / 4) - 1]
            for k in (1, 2, 3)
        ]
        expected.append(
            (key, len(group_values), min(group_values), *quartiles, max(group_values))
        )
    assert_rows_equal(exact_quartiles(values, ["key"], "value"), expected)


def test_histogram_splits_large_group_into_slices(values):
    slices_df = (
        sliced_histogram(values, ["key"], "value").where("key = 'large'").select(SLICE)
    )
    assert slices_df.distinct().count() >= 6


@pytest.mark.parametrize(
    ("threshold", "rungs_per_pass"), [(2.5, 1000), (3.1, 150), (0.9, 1000)]
)
def test_trimming_matches_iterative_reference(
    values, groups, threshold, rungs_per_pass
):
    result = trim_high_outliers(values, ["key"], "value", threshold, rungs_per_pass)
    assert_rows_equal(
        result,
        [
            (key, *expected_trim_stats(group_values, threshold))
            for key, group_values in groups.items()
        ],
    )


def test_trimming_rejects_negative_threshold(values):
    with pytest.raises(ValueError, match="must not be negative"):
        trim_high_outliers(values, ["key"], "value", -1)


def test_trailing_medians_for_group_spanning_many_slices(spark, either_join):
    choice = random.Random(4).choice
    values = [None, *[7.5] * 200, *map(float, range(400))]
    rows = [
        ("large", choice([*range(9), 20, None]), choice(values)) for _ in range(4000)
    ]
    rows += [
        (choice(["a", "b", "c", None]), choice(range(12)), choice(values))
        for _ in range(40)
    ]

    expected = []
    for key, period in {row[:2] for row in rows if None not in row[:2]}:
        window_periods = range(period - 3, period)
        if window_values := [
            v for k, p, v in rows if k == key and p in window_periods and v is not None
        ]:
            expected.append(
                (key, period, len(window_values), statistics.median(window_values))
            )
    df = table(spark, rows, "key string, period int, value double")
    assert_rows_equal(
        trailing_medians(df, ["key"], "period", "value", span=3), expected
    )

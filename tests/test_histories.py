"""Tests comparing intermittent demand, level shifts and reorder policies with per-pair reference results."""

from fractions import Fraction
from itertools import pairwise
from math import log
from random import Random
from statistics import fmean, variance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stocklens import schemas
from stocklens.forecasting.intermittent import slow_mover_forecast
from stocklens.forecasting.level_shifts import find_change_points, detect_level_shifts
from stocklens.operators.policies import POLICIES, reorder_policy_backtest
from stocklens.queries import inventory, sql
from tests.helpers import (
    assert_rows_equal,
    make_df,
    month,
    make_product,
    make_record,
    run_sql,
    collect_tuples,
)

HISTORIES_SQL = """SELECT product_id, district_id,
    list(month ORDER BY month), list(consumption ORDER BY month)
FROM settled WHERE consumption >= 0 GROUP BY ALL HAVING count(*) >= 12"""


def make_histories_df(spark, series: dict[str, list[int]]):
    rows = (
        make_record(product_id, at=month_idx, used=x)
        for product_id in series
        for month_idx, x in enumerate(series[product_id])
    )
    return make_df(spark, rows)


def reference_exponential_smoothing(series: list[int], alpha: float) -> tuple:
    last_demand_period = next(period for period, x in enumerate(series, 1) if x)
    size = series[last_demand_period - 1]
    interval = last_demand_period
    probability = 1 / last_demand_period
    abs_errors = []
    for period, x in enumerate(series[last_demand_period:], last_demand_period + 1):
        abs_errors.append((abs(x - size / interval), abs(x - size * probability)))
        probability += alpha * ((x > 0) - probability)
        if x:
            size += alpha * (x - size)
            interval = interval + alpha * (period - last_demand_period - interval)
            last_demand_period = period
    naive_mae = fmean(abs(b - a) for a, b in pairwise(series[:-6]))
    mase_scores = (
        fmean(method_errors) / naive_mae if naive_mae else None
        for method_errors in zip(*abs_errors[-6:])
    )
    return (
        len(series),
        series.count(0),
        size / interval,
        size * probability,
        *mase_scores,
    )


@pytest.mark.parametrize("weight", [0.1, 0.35])
def test_intermittent_forecast_matches_reference_implementation(spark, weight):
    rng = Random(0)
    series = {f"P{i}": rng.choices([0, 0, 1, 4, 30], k=1 + i % 30) for i in range(150)}
    series |= {
        "dies": [5] * 6 + [0] * 6,
        "late": [0] * 6 + [5] * 6,
        "just": [0] * 3 + [2] * 9,
    }
    intermittent = {
        product_id: s
        for product_id, s in series.items()
        if 4 * s.count(0) >= len(s) >= 12 and any(s[:-6])
    }
    assert {"dies", "just"} <= intermittent.keys() and "late" not in intermittent
    expected = [
        (product_id, "D1", *reference_exponential_smoothing(history, weight))
        for product_id, history in intermittent.items()
    ]
    assert_rows_equal(
        slow_mover_forecast(make_histories_df(spark, series), weight), expected
    )


def brute_force_change_points(
    series: list[int], min_length: int = 6, penalty: float = 3.0
) -> list[int]:
    n, cost = len(series), {}

    def enumerate_segmentations(start: int):
        yield [start, n]
        for change_point in range(start + min_length, n - min_length + 1):
            yield from (
                [start, *rest] for rest in enumerate_segmentations(change_point)
            )

    for i, j in ((i, j) for j in range(n + 1) for i in range(j)):
        cost[i, j] = sum(x * x for x in series[i:j]) - Fraction(
            sum(series[i:j]) ** 2, j - i
        )
    change_penalty = penalty * log(n) * variance(series)
    candidates = [
        (sum(map(cost.get, pairwise(s))) + (len(s) - 2) * change_penalty, s)
        for s in enumerate_segmentations(0)
    ]
    tie_threshold = min(candidates)[0] * (1 + 1e-9)
    return min(
        (len(bounds), bounds)
        for total_cost, bounds in candidates
        if total_cost <= tie_threshold
    )[1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=6, max_size=14),
    st.integers(2, 3),
    st.sampled_from([0.01, 0.3, 3.0]),
    st.sampled_from([0, 10**17]),
)
def test_change_points_match_brute_force_including_ties(
    offsets, min_length, penalty, base
):
    series = [base + offset for offset in offsets]
    actual = find_change_points(np.array([series, series[::-1]]), min_length, penalty)
    expected = [
        brute_force_change_points(history, min_length, penalty)
        for history in (series, series[::-1])
    ]
    assert [np.flatnonzero(bounds).tolist() for bounds in actual] == expected


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_level_shifts_match_brute_force_on_full_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for *pair, months, series in collect_tuples(
        run_sql(sql.with_shared_ctes(HISTORIES_SQL), data_dir)
    ):
        previous_mean = None
        for i, j in pairwise(brute_force_change_points(series)):
            mean = fmean(series[i:j])
            shift = mean - previous_mean if i else None
            expected.append((*pair, months[i], months[j - 1], j - i, mean, shift))
            previous_mean = mean
    assert_rows_equal(inventory.demand_level_shifts(spark, data_dir), expected)


def test_detects_sustained_level_shift_and_ignores_spike(spark):
    series = {
        "step": [10] * 8 + [40] * 7,
        "spike": [10] * 7 + [400] + [10] * 7,
        "short": [1] * 11,
    }
    actual = detect_level_shifts(make_histories_df(spark, series))
    expected = [
        ("step", month(0), None),
        ("step", month(8), 30.0),
        ("spike", month(0), None),
    ]
    assert_rows_equal(actual.select("product_id", "start_month", "shift"), expected)


def test_policy_backtest_with_missing_months_and_custom_policy(spark):
    consumption = {0: 10, 1: 10, 2: 5, 5: 20}
    records = make_df(
        spark,
        [
            make_record(at=month_idx, used=units, begin=10)
            for month_idx, units in consumption.items()
        ],
    )
    products = make_df(
        spark, [make_product(lead_time_days=45)], schemas.PRODUCTS_SCHEMA
    )
    actual = reorder_policy_backtest(
        records, products, POLICIES | {"never": lambda *_: lit(0)}
    )
    # Closing stock is 0, 0, 15, 15 under the alert policy and 0, 0, 25, 5 under the top-up policy.
    expected = [("alert", 4, 2, 10, 40, 7.5), ("top_up", 4, 2, 10, 85, 7.5)]
    assert_rows_equal(
        actual.drop(*schemas.PAIR_KEY), [*expected, ("never", 4, 4, 35, 0, 0.0)]
    )

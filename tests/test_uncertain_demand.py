"""Tests for orders and reorder points based on probabilistic demand forecasts."""

from collections import Counter
from itertools import product as all_choices
from math import ceil, prod
from random import Random
from statistics import fmean

import numpy as np
import pytest

from stocklens.forecasting import intermittent, safety_stock
from stocklens.operators.allocation import fund_orders, stochastic_needs
from stocklens.operators.benefits import UsageProbability
from stocklens.queries import forecasts
from stocklens.schemas import PAIR_KEY, PRODUCTS_SCHEMA
from tests.helpers import (
    assert_rows_equal,
    make_df,
    make_product,
    make_record,
    run_sql,
    settings,
    collect_tuples,
)
from tests.test_replenishment import FUTURE_DEMAND_SQL

DEMAND_SCENARIO_COLUMNS = [
    *PAIR_KEY,
    "criticality",
    "unit_cost_fcfa",
    "stock_end",
    "demands",
]
CRITICALITY_WEIGHTS = {"Vital": 3, "Essentiel": 2, "other": 1}


def compute_averted_shortage(pair: tuple, units: int) -> float:
    _, _, criticality, _, stock, demands = pair
    return CRITICALITY_WEIGHTS[criticality] * fmean(
        min(max(d - stock, 0), units) for d in demands
    )


@pytest.mark.parametrize("budget", [0, 400, 2500, 20000])
def test_averted_shortage_is_within_one_unit_of_the_optimum(spark, budget):
    rng = Random(4)
    pairs = [
        (
            f"P{i}",
            "D1",
            rng.choice([*CRITICALITY_WEIGHTS]),
            i % 15,
            rng.randrange(45),
            demands,
        )
        for i, demands in enumerate([rng.choices(range(40), k=8) for _ in range(40)])
    ]
    best = np.zeros(budget + 1)
    for pair in pairs:
        previous_best, cost = best.copy(), pair[3]
        for units in (units for units in range(40) if units * cost <= budget):
            candidate = previous_best[
                : budget + 1 - units * cost
            ] + compute_averted_shortage(pair, units)
            best[units * cost :] = np.maximum(best[units * cost :], candidate)

    needs = stochastic_needs(spark.createDataFrame(pairs, DEMAND_SCENARIO_COLUMNS))
    orders = {
        row[0]: row
        for row in fund_orders(needs, budget, curve=UsageProbability()).collect()
    }
    at_risk_pairs = [pair for pair in pairs if max(pair[5]) > pair[4]]
    assert len(orders) == len(at_risk_pairs) < len(pairs)
    for pair in at_risk_pairs:
        assert orders[pair[0]].benefit == pytest.approx(
            compute_averted_shortage(pair, orders[pair[0]].funded_units)
        )
    assert sum(row.cost_fcfa for row in orders.values()) <= budget
    assert -1e-6 <= best[-1] - sum(row.benefit for row in orders.values()) < 3


def test_demand_quantiles_use_most_specific_group_with_enough_samples(spark):
    rng = Random(1)
    group_sizes = {(1, 1): 400, (1, 2): 30, (2, 1): 50}
    scores = {
        key: [rng.randrange(-12, 32) / 4 for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [
        (*key, 64.0 + 32 * score, 64.0, 32.0) for key in scores for score in scores[key]
    ]
    columns = ["horizon", "size_band", "actual", "lead_forecast", "scale"]
    scaled = spark.createDataFrame(rows, columns)
    quantiles = safety_stock.with_demand_quantiles(
        scaled, safety_stock.score_quantiles(scaled)
    )
    actual = sorted(
        quantiles.select("horizon", "size_band", "demands").distinct().collect()
    )
    for n_groups, row in zip((1, 2, 3), actual, strict=True):
        pooled = [
            score for key in list(group_sizes)[:n_groups] for score in scores[key]
        ]
        expected = np.maximum(
            64 + 32 * np.quantile(pooled, safety_stock.QUANTILE_LEVELS), 0
        )
        assert row.demands == pytest.approx(expected, abs=0.501)


def test_orders_meet_service_levels_and_beat_pro_rata_allocation_out_of_sample(
    spark, medium_dir, tmp_path
):
    future_demand = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(FUTURE_DEMAND_SQL, medium_dir))
    }
    orders = forecasts.orders_against_shortage(spark, medium_dir, str(tmp_path))
    rows = orders.join(
        spark.read.parquet(f"{tmp_path}/shortage_orders/outlook"), PAIR_KEY
    ).collect()
    funding_ratio = sum(row.cost_fcfa for row in rows) / sum(
        r.needed_units * r.unit_cost_fcfa for r in rows
    )
    cases = []
    for row in rows:
        monthly_demand = [
            future_demand.get((*row[:2], offset + 1))
            for offset in range(row.lead_months)
        ]
        if None not in monthly_demand:
            allocations = row.funded_units, funding_ratio * row.needed_units
            cases.append(
                (
                    sum(monthly_demand) - row.stock_end,
                    *allocations,
                    row.weight,
                    row.service_level,
                )
            )
    net_demand, funded, pro_rata, weights, service_levels = np.array(cases).T
    assert 0.499 < funding_ratio <= 0.5
    assert np.mean(net_demand <= funded) == pytest.approx(
        service_levels.mean(), abs=0.03
    )
    assert weights @ np.maximum(net_demand - funded, 0) < 0.8 * (
        weights @ np.maximum(net_demand - pro_rata, 0)
    )


def test_orders_are_consistent_and_deterministic_on_edge_cases(spark, awkward_dir):
    orders = forecasts.orders_against_shortage(
        spark, awkward_dir, budget_fcfa=9000
    ).collect()
    assert 0 < sum(row.cost_fcfa for row in orders) <= 9000
    for row in orders:
        assert (
            0
            <= row.shortage_with_order
            <= row.shortage_without_order
            <= row.needed_units
        )
        assert (row.service_level == 1) == (row.funded_units == row.needed_units)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows_equal(
            forecasts.orders_against_shortage(spark, awkward_dir, budget_fcfa=9000),
            orders,
        )


def brute_force_demand_quantile(
    sizes: list[int], demand_prob: float, n_months: int, level: float
) -> int:
    """Compute a quantile of total demand by enumerating every sequence of monthly outcomes."""
    outcomes = [
        (0, 1 - demand_prob),
        *((size, demand_prob / len(sizes)) for size in sizes),
    ]
    pmf = Counter()
    for scenario in all_choices(outcomes, repeat=n_months):
        pmf[sum(units for units, _ in scenario)] += prod(prob for _, prob in scenario)
    return min(
        t for t in pmf if sum(p for u, p in pmf.items() if u <= t) >= level - 1e-9
    )


@pytest.mark.parametrize("largest", [1, 256, 10**12])
def test_demand_quantile_is_exact_for_small_sizes_and_conservative_for_large(largest):
    rng = Random(largest)
    for _ in range(100):
        sizes = [rng.randint(1, largest) for _ in range(rng.randint(1, 4))]
        args = sizes, rng.choice([0.05, 0.5, 1.0]), rng.randint(1, 4), rng.random()
        tolerance = args[2] * (ceil(largest / intermittent.SIZE_GRID_STEPS) - 1)
        assert (
            0
            <= intermittent.lead_time_demand_quantile(*args)
            - brute_force_demand_quantile(*args)
            <= tolerance
        )


def test_intermittent_reorder_points_match_reference_implementation(spark):
    def reference_forecast(observed: list[int], horizon: int) -> tuple[float, int]:
        demand_prob = 0.0
        for position, units in enumerate(observed, 1):
            demand_prob = (
                demand_prob + 0.1 * ((units > 0) - demand_prob)
                if demand_prob
                else (units > 0) / position
            )
        return demand_prob, brute_force_demand_quantile(
            [units for units in observed if units], demand_prob, horizon, 0.9
        )

    rng = Random(8)
    intermittent_series = {
        f"P{i}": [0] * 4 + rng.choices([0, 0, 1, 4, 9], k=8 + i % 5) for i in range(12)
    }
    intermittent_series |= {"dead": [0] * 12, "woken": [0] * 11 + [5]}
    lead_months = {name: 1 + i % 3 for i, name in enumerate(intermittent_series)}
    series = intermittent_series | {"steady": [3] * 12, "young": [0, 1] * 5}
    series |= dict.fromkeys(
        ["unlisted", "no lead time", "endless lead time"], [0, 1] * 6
    )
    lead_days = {
        name: 30 * lead_months.get(name, 1) for name in series if name != "unlisted"
    }
    lead_days |= {"no lead time": None, "endless lead time": 10**12}
    records = [
        make_record(name, at=month_index, used=x)
        for name in series
        for month_index, x in enumerate(series[name])
    ]
    products = make_df(
        spark,
        [make_product(name, lead_time_days=lead_days[name]) for name in lead_days],
        PRODUCTS_SCHEMA,
    )

    expected = []
    for name, history in intermittent_series.items():
        horizon = lead_months[name]
        origins = range(len(history) - horizon - 5, len(history) - horizon + 1)
        covered = [
            sum(history[n : n + horizon]) <= reference_forecast(history[:n], horizon)[1]
            for n in origins
        ]
        expected.append(
            (
                name,
                "D1",
                horizon,
                len(history),
                *reference_forecast(history, horizon),
                6,
                sum(covered),
            )
        )
    actual = intermittent.slow_mover_reorder_points(
        make_df(spark, records), products, 0.9
    )
    assert_rows_equal(actual, expected)


def test_intermittent_coverage_is_close_to_target_service_level(spark, medium_dir):
    rows = forecasts.slow_mover_reorder_points(spark, medium_dir).collect()
    assert (
        0.92
        <= sum(row.n_covered for row in rows) / sum(row.n_cases for row in rows)
        <= 0.98
    )


@pytest.mark.parametrize(
    "name", ["orders_against_shortage", "slow_mover_reorder_points"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(forecasts, name)(spark, empty_dir).isEmpty()

"""Tests for budget allocation against a brute-force optimum."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from stocklens.__main__ import main
from stocklens.operators.allocation import budget_frontier, fund_orders
from stocklens.queries import alerts, sql
from stocklens.schemas import INT, LONG, TEXT, schema
from tests.helpers import column, make_df

NEEDS_SCHEMA = schema(
    product_id=TEXT,
    district_id=TEXT,
    weight=INT,
    needed_units=LONG,
    unit_cost_fcfa=LONG,
)
COSTED_ORDERS_SQL = """SELECT product_id, district_id,
    CASE criticality WHEN 'Vital' THEN 3 WHEN 'Essentiel' THEN 2 ELSE 1 END, units, unit_cost_fcfa
FROM pair_orders WHERE unit_cost_fcfa >= 0"""


def make_needs_df(spark, orders: list[tuple]):
    rows = (
        dict(zip(NEEDS_SCHEMA.names, (f"P{i:05}", "D1", *order)))
        for i, order in enumerate(orders)
    )
    return make_df(spark, rows, NEEDS_SCHEMA)


def validate_plan_and_sum_benefit(plan: list, budget: int) -> float:
    for row in plan:
        assert 0 <= row.funded_units <= row.needed_units
        assert row.unit_cost_fcfa or row.funded_units == row.needed_units
        assert row.cost_fcfa == row.funded_units * row.unit_cost_fcfa
        funded_share = row.funded_units / row.needed_units
        assert row.benefit == pytest.approx(
            row.weight * row.funded_units * (2 - funded_share)
        )
    assert sum(row.cost_fcfa for row in plan) <= budget
    return sum(row.benefit for row in plan)


def brute_force_optimum(orders: list[tuple], budget: int) -> float:
    """Return the maximum benefit by trying every order quantity at every budget (bounded knapsack)."""
    best = np.zeros(budget + 1)
    for weight, needed, cost in orders:
        prev_best = best.copy()
        for units in (units for units in range(needed + 1) if units * cost <= budget):
            candidate = prev_best[: budget + 1 - units * cost] + weight * units * (
                2 - units / needed
            )
            best[units * cost :] = np.maximum(best[units * cost :], candidate)
    return best[-1]


@pytest.mark.parametrize("share", [0, 0.03, 0.5, 0.999, 1])
def test_plan_is_within_one_unit_of_optimum(spark, share):
    randint = Random(3).randint
    orders = [(randint(1, 3), randint(1, 40), randint(0, 29)) for _ in range(60)]
    budget = int(share * sum(needed * cost for _, needed, cost in orders))
    benefit = validate_plan_and_sum_benefit(
        fund_orders(make_needs_df(spark, orders), budget).collect(), budget
    )
    assert -1e-6 <= brute_force_optimum(orders, budget) - benefit < 6


def test_ties_are_broken_by_id_regardless_of_partitioning(spark):
    for n_partitions in (1, 7):
        plan = fund_orders(
            make_needs_df(spark, [(2, 1, 10)] * 3001).repartition(n_partitions)
        )
        assert (
            column(plan.orderBy("product_id"), "funded_units")
            == [1] * 1500 + [0] * 1501
        )


def test_budget_exceeding_int64_is_enforced_exactly(spark):
    orders = [(1 + i % 3, 10**9 + i, 4 * 10**9 + i) for i in range(12)]
    budget = sum(needed * cost for _, needed, cost in orders) // 2
    plan = fund_orders(make_needs_df(spark, orders)).collect()
    validate_plan_and_sum_benefit(plan, budget)
    assert budget > 2**63 and budget - sum(row.cost_fcfa for row in plan) < 5 * 10**9


def test_cli_accepts_budget_and_query_rejects_negative_budget(
    spark, small_dir, tmp_path
):
    main(
        [
            "orders_within_budget",
            small_dir,
            "--budget-fcfa",
            "5000",
            "--save",
            f"{tmp_path}/plan",
        ]
    )
    assert 0 < sum(column(spark.read.parquet(f"{tmp_path}/plan"), "cost_fcfa")) <= 5000
    with pytest.raises(ValueError):
        alerts.orders_within_budget(spark, small_dir, -1)


def test_each_frontier_point_is_optimal_for_its_budget(spark):
    randint = Random(5).randint
    orders = [(randint(1, 3), randint(1, 25), randint(0, 19)) for _ in range(30)]
    frontier = budget_frontier(make_needs_df(spark, orders)).collect()
    assert len(frontier) > 10
    for row in frontier:
        assert row.benefit == pytest.approx(
            brute_force_optimum(orders, int(row.budget_fcfa))
        )
    for lower, upper in pairwise(frontier):
        slope = (upper.benefit - lower.benefit) / int(
            upper.budget_fcfa - lower.budget_fcfa
        )
        assert upper.marginal_benefit - 1e-9 <= slope <= lower.marginal_benefit + 1e-9


def test_frontier_handles_zero_cost_orders_and_empty_input(spark, empty_dir):
    (row,) = budget_frontier(make_needs_df(spark, [(3, 5, 0), (1, 2, 0)])).collect()
    assert (row.budget_fcfa, row.budget_share, row.benefit) == (0, None, 17)
    assert alerts.budget_frontier(spark, empty_dir).isEmpty()

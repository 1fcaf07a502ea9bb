"""Tests for safety stock on holdout months and for reconciliation against a dense solver."""

from collections import defaultdict
from itertools import product as all_choices
from math import ceil, isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stocklens.forecasting import reconciliation, safety_stock
from stocklens.queries import forecasts, sql
from stocklens.schemas import PAIR_KEY
from tests.helpers import (
    assert_rows_equal,
    make_district,
    make_df,
    month,
    make_product,
    make_record,
    run_sql,
    settings,
    collect_tuples,
    write_tables,
)

REPORTING_PAIRS_SQL = """
SELECT product_id, district_id, consumption, stock_end, lead_time_days
FROM settled JOIN products USING (product_id) JOIN districts USING (district_id)
WHERE consumption IS NOT NULL AND stock_end IS NOT NULL
  AND month = (SELECT date_trunc('month', max(month)) FROM consumption_monthly)
"""
FUTURE_DEMAND_SQL = """
SELECT product_id, district_id,
       date_diff('month', (SELECT max(month) FROM consumption_monthly), month) AS ahead,
       arg_max(consumption, (reported_at, report_id))
FROM consumption_reports WHERE consumption IS NOT NULL GROUP BY ALL
"""


def query_reporting_pairs(data_dir: str) -> list[tuple]:
    return collect_tuples(
        run_sql(sql.with_shared_ctes(REPORTING_PAIRS_SQL.strip()), data_dir)
    )


@pytest.fixture(scope="module")
def later_demand(medium_dir) -> dict[tuple, int]:
    """Return reported demand keyed by product, district and months after the table's last month."""
    return {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(FUTURE_DEMAND_SQL, medium_dir))
    }


def test_reorder_points_meet_service_level_out_of_sample(
    spark, medium_dir, later_demand, tmp_path
):
    cases = []
    for row in forecasts.safety_stock_levels(
        spark, medium_dir, str(tmp_path)
    ).collect():
        monthly_demand = [
            later_demand.get((*row[:2], offset + 1))
            for offset in range(row.lead_months)
        ]
        if None not in monthly_demand:
            baseline_point = 2 * row.lead_months * row.last_consumption
            cases.append((sum(monthly_demand), row.reorder_point, baseline_point))
    demand, reorder_points, baseline_points = np.array(cases).T

    def pinball_loss(stock: np.ndarray) -> int:
        return np.maximum(19 * (demand - stock), stock - demand).sum()

    assert 0.92 <= np.mean(demand <= reorder_points) <= 0.98 and pinball_loss(
        reorder_points
    ) <= 0.6 * pinball_loss(baseline_points)
    coverage = spark.read.parquet(f"{tmp_path}/safety_stock/coverage")
    report = coverage.orderBy("lead_months").collect()
    assert 0.92 <= report[0].coverage <= 0.98
    assert report[0].n_cases == sum(row.n_cases for row in report[1:]) > 5000


def test_stock_levels_are_complete_consistent_and_deterministic_on_edge_cases(
    spark, awkward_dir
):
    levels = forecasts.safety_stock_levels(spark, awkward_dir).collect()
    pairs = [row for row in query_reporting_pairs(awkward_dir) if (row[4] or 0) > 0]
    assert_rows_equal(
        [row[:5] for row in levels], [(*p[:2], ceil(p[4] / 30), *p[2:4]) for p in pairs]
    )
    for row in levels:
        assert 0 <= row.expected_demand <= row.reorder_point
        assert row.safety_stock == row.reorder_point - row.expected_demand
        assert row.order_units == max(0, row.reorder_point - row.current_stock)
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows_equal(forecasts.safety_stock_levels(spark, awkward_dir), levels)


def test_planning_handles_a_single_month_of_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        consumption_monthly=[
            make_record("P1"),
            make_record("P1", "D2", used=20),
            make_record("P2", used=0),
        ],
        products=[
            make_product("P1", lead_time_days=31),
            make_product("P2", lead_time_days=10**12),
        ],
        districts=[make_district("D1"), make_district("D2")],
    )
    levels = forecasts.safety_stock_levels(spark, data_dir).orderBy(PAIR_KEY).collect()
    assert [row.expected_demand for row in levels] == [200, 40, 0]
    assert all(row.safety_stock > 0 for row in levels)
    reconciled = forecasts.reconciled_forecasts(spark, data_dir).where(
        "product_id = 'P1'"
    )
    expected = [("D1", 100.0, 100.0), ("D2", 20.0, 20.0), (None, 120.0, 120.0)]
    assert_rows_equal(
        reconciled.select("district_id", "base_forecast", "forecast"), expected
    )


@pytest.mark.parametrize(
    "query", [forecasts.safety_stock_coverage, forecasts.reconciled_forecasts]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_lead_time_demand_requires_a_complete_window(spark):
    consumption = {0: 1, 1: 2, 2: 4, 3: 8, 5: 16, 6: 32, 7: -1, 8: 64, 9: 128}
    series = make_df(
        spark,
        [
            make_record(at=month_index, used=units)
            for month_index, units in consumption.items()
        ],
    )
    series = series.withColumns({"lead_months": lit(2), "category": lit("A")})
    labeled = safety_stock.build_lead_time_examples(series).dropna(subset="actual")
    expected = [
        (month(0), month(2), 6),
        (month(1), month(3), 12),
        (month(7), month(9), 192),
    ]
    assert_rows_equal(labeled.select("month", "target_month", "actual"), expected)


def test_holdout_months_are_evaluated_but_excluded_from_calibration(spark, tmp_path):
    def run_scenario(name: str, surge_factor: int) -> tuple[list, float]:
        rng = Random(0)
        records = [
            make_record(
                f"P{i}",
                at=month_index,
                used=rng.randrange(50, 99) * (surge_factor if month_index >= 30 else 1),
            )
            for i in range(10)
            for month_index in range(36)
        ]
        dimensions = {
            "products": [make_product(f"P{i}") for i in range(10)],
            "districts": [make_district()],
        }
        data_dir = write_tables(
            tmp_path / name, consumption_monthly=records, **dimensions
        )
        coverage = (
            forecasts.safety_stock_coverage(spark, data_dir, data_dir, 0.8)
            .first()
            .coverage
        )
        return (
            collect_tuples(spark.read.parquet(f"{data_dir}/safety_stock/margins")),
            coverage,
        )

    (steady_margins, steady_coverage), (surge_margins, surge_coverage) = run_scenario(
        "steady", 1
    ), run_scenario("surge", 50)
    assert (
        steady_margins
        and steady_margins == surge_margins
        and 0.65 < steady_coverage < 0.95
        and surge_coverage < 0.5
    )


@pytest.mark.parametrize("level", [0.7, 0.95])
def test_margins_match_per_group_conformal_quantiles(spark, level):
    rng = Random(1)
    group_sizes = {(1, 1): 400, (1, 2): 30, (2, 1): 50}
    scores = {
        key: [rng.randrange(-64, 256) / 32 for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [
        (*key, 64.0 + 32 * score, 64.0, 32.0) for key in scores for score in scores[key]
    ]
    columns = ["horizon", "size_band", "actual", "lead_forecast", "scale"]
    scaled = spark.createDataFrame(rows, columns)
    reorder_points = safety_stock.with_reorder_points(
        scaled, safety_stock.calibrate(scaled, level), level
    )

    def reference_reorder_point(*groups: tuple) -> int:
        sorted_scores = sorted(score for key in groups for score in scores[key])
        return ceil(
            64
            + 32
            * ceil(100 * sorted_scores[ceil((len(sorted_scores) + 1) * level) - 1])
            / 100
        )

    group_point, horizon_point, global_point = (
        reference_reorder_point(*list(group_sizes)[:n]) for n in (1, 2, 3)
    )
    actual = reorder_points.select("horizon", "size_band", "reorder_point").distinct()
    assert_rows_equal(
        actual, [(1, 1, group_point), (1, 2, horizon_point), (2, 1, global_point)]
    )


def brute_force_reconciliation(
    base_forecasts: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Solve non-negative weighted least squares by trying every active set. The national series is last."""
    n = len(base_forecasts) - 1
    stddevs = np.sqrt(variances)
    summing_matrix = np.vstack([np.eye(n), np.ones(n)])
    solutions = []
    for is_free in all_choices([False, True], repeat=n):
        design = summing_matrix[:, list(is_free)]
        solutions.append(
            design
            @ np.linalg.lstsq(design / stddevs[:, None], base_forecasts / stddevs)[0]
        )
    feasible = (solution for solution in solutions if (solution >= 0).all())
    return min(
        feasible,
        key=lambda solution: ((solution - base_forecasts) ** 2 / variances).sum(),
    )


def test_reconciliation_matches_dense_solver(spark):
    rng, rows, expected = np.random.default_rng(0), [], []
    for product_index in range(120):
        district_ids = [*(f"D{i}" for i in range(rng.integers(1, 7))), None]
        base_forecasts = rng.integers(0, 6, len(district_ids)) ** 3.0
        variances = 10 ** rng.uniform(-1, 2, len(district_ids))
        product_rows = [
            *zip(
                [f"P{product_index}"] * len(district_ids),
                district_ids,
                base_forecasts.tolist(),
                variances.tolist(),
            )
        ]
        rows += product_rows
        expected += [
            (*row, x)
            for row, x in zip(
                product_rows,
                brute_force_reconciliation(base_forecasts, variances).tolist(),
            )
        ]
    assert sum(row[2] > 0 and row[4] == 0 for row in expected) > 20
    base_forecasts = spark.createDataFrame(
        rows, [*PAIR_KEY, "base_forecast", "variance"]
    )
    assert_rows_equal(
        reconciliation.reconcile(base_forecasts), expected, tolerance=1e-7
    )


def test_variance_increases_with_backtest_error(spark):
    errors = {"steady": 1, "erratic": 50}
    backtest_rows = [
        (name, 4.5, 99.0, 99 + error) for name, error in errors.items()
    ] * 6
    backtests = spark.createDataFrame(
        backtest_rows, ["id", "level", "forecast", "actual"]
    )
    predictions = [(name, 4.5, 99.0) for name in (*errors, "new")]
    predictions = spark.createDataFrame(predictions, ["id", "level", "forecast"])
    actual = (
        reconciliation.with_variances(predictions, backtests, ["id"])
        .orderBy("variance")
        .collect()
    )
    assert [row.id for row in actual] == ["steady", "new", "erratic"] and actual[
        0
    ].variance > 0


def test_reconciled_forecasts_are_coherent_on_edge_cases(spark, awkward_dir):
    rows = forecasts.reconciled_forecasts(spark, awkward_dir).collect()
    district_rows = [row for row in rows if row.district_id is not None]
    assert_rows_equal(
        [row[:3] for row in district_rows],
        [pair[:3] for pair in query_reporting_pairs(awkward_dir)],
    )
    product_totals = defaultdict(lambda: np.zeros(2))
    for row in district_rows:
        product_totals[row.product_id] += (row.last_consumption, row.forecast)
    national_rows = [
        (r[0], float(r.last_consumption), r.forecast)
        for r in rows
        if r not in district_rows
    ]
    assert_rows_equal(
        national_rows,
        [
            (product_id, *totals.tolist())
            for product_id, totals in product_totals.items()
        ],
    )
    for row in rows:
        assert min(row[3:]) >= 0 and row.variance > 0 and all(map(isfinite, row[3:]))


def test_reconciled_forecasts_beat_naive_baseline_out_of_sample(
    spark, medium_dir, later_demand
):
    rows = forecasts.reconciled_forecasts(spark, medium_dir).collect()
    cases = [
        (later_demand[*row[:2], 1], row)
        for row in rows
        if (*row[:2], 1) in later_demand
    ]
    cases = [(demand, row) for demand, row in cases if row.district_id is not None]
    errors = [
        (demand - row.forecast, demand - row.last_consumption) for demand, row in cases
    ]
    model_error, naive_error = np.abs(errors).sum(axis=0)
    assert model_error <= 0.9 * naive_error
    assert (
        sum(abs(row.forecast - row.base_forecast) > 0.01 for row in rows)
        > len(rows) / 2
    )

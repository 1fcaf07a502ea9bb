"""Backtests of learned reorder points and forecast reconciliation, checked against reference results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stocklens.forecasting.reconciliation import evaluate_reconciliation_methods
from stocklens.operators.policies import OUTCOME_COLUMNS
from stocklens.plans import replenishment
from stocklens.queries import forecasts
from stocklens.schemas import PAIR_KEY
from stocklens.sources.inputs import InputTables
from tests.helpers import assert_rows_equal, month

SERVICE_LEVELS = ["service_80", "service_90", "service_95", "service_99"]


def reference_policy_backtest(points: list, level: str) -> list[int]:
    stock = max(points[0].stock_beginning or 0, 0)
    open_orders = {}
    totals = np.zeros(6, int)
    for point in points:
        start = points[0].month
        month_index = (
            12 * (point.month.year - start.year) + point.month.month - start.month
        )
        stock += sum(
            open_orders.pop(due) for due in list(open_orders) if due <= month_index
        )
        served = min(stock, point.consumption)
        stock -= served
        ordered = max(point[level] - stock - sum(open_orders.values()), 0)
        open_orders[month_index + point.lead_months] = ordered
        if month_index >= point.lead_months:
            totals += [
                1,
                point.consumption,
                stock == 0,
                point.consumption - served,
                ordered,
                stock,
            ]
    return totals.tolist()


@pytest.fixture(scope="module")
def tradeoff(spark, medium_dir, tmp_path_factory) -> tuple[list, str]:
    """Return the service level trade-off report and the directory of its intermediate tables."""
    output_dir = tmp_path_factory.mktemp("tradeoff")
    report = forecasts.service_level_tradeoff(spark, medium_dir, str(output_dir))
    return report.collect(), f"{output_dir}/service_levels"


def test_order_up_to_policy_matches_reference_implementation(spark, tradeoff):
    _, tables_dir = tradeoff
    histories = defaultdict(list)
    points = spark.read.parquet(f"{tables_dir}/reorder_points").where(
        "consumption >= 0"
    )
    for point in points.orderBy("month").collect():
        histories[point[:2]].append(point)
    expected = [
        (*pair, level, *reference_policy_backtest(history, level))
        for pair, history in histories.items()
        for level in SERVICE_LEVELS
    ]
    outcomes = spark.read.parquet(f"{tables_dir}/outcomes").where(
        col("policy").isin(SERVICE_LEVELS)
    )
    assert len(expected) > 4000
    assert_rows_equal(outcomes.select(*PAIR_KEY, "policy", *OUTCOME_COLUMNS), expected)


def test_higher_service_levels_are_reached_with_more_stock(tradeoff):
    vital = {row.policy: row for row in tradeoff[0] if row.criticality == "Vital"}
    for metric in ("in_stock_rate", "served_share", "avg_stock_fcfa"):
        assert np.all(np.diff([vital[level][metric] for level in SERVICE_LEVELS]) > 0)
    for name, level in zip(SERVICE_LEVELS, replenishment.SERVICE_LEVELS):
        assert vital[name].in_stock_rate >= level - 0.02
    assert vital["service_80"].in_stock_rate > vital["alert"].in_stock_rate


def test_reconciliation_methods_match_worked_example(spark):
    schema = """product_id string, district_id string, target_month date, last_consumption long,
        base_forecast double, variance double, actual long"""
    base_forecasts = [
        ("P1", None, month(1), 50, 60.0, 2.0, 52),
        ("P1", "D1", month(1), 20, 10.0, 1.0, 14),
        ("P1", "D2", month(1), 30, 30.0, 1.0, None),
        ("P1", None, month(2), 0, 8.0, 2.0, None),
        ("P1", "D1", month(2), 0, 0.0, 1.0, 0),
        ("P1", "D2", month(2), 0, 0.0, 1.0, -5),
    ]
    methods = ["last_month", "base", "bottom_up", "top_down", "weighted"]
    expected = {
        (month(1), "national"): [2.0, 8.0, 12.0, 8.0, 2.0],
        (month(1), "district"): [6.0, 4.0, 4.0, 1.0, 1.0],
        (month(2), "district"): [0.0, 0.0, 0.0, 4.0, 2.0],
    }
    assert_rows_equal(
        evaluate_reconciliation_methods(
            spark.createDataFrame(base_forecasts, schema)
        ).drop("relative_error", "relative_bias"),
        [
            (*key, method, 1, error)
            for key, errors in expected.items()
            for method, error in zip(methods, errors)
        ],
    )


def test_backtest_base_forecasts_and_variances_have_no_lookahead(
    spark, small_dir, tmp_path
):
    records, *dimensions = InputTables(spark, small_dir).star
    last_month = records.agg(F.max("month")).first()[0]
    surge = col("consumption") * when(col("month") == last_month, 5).otherwise(1)
    results = []
    for name, df in {
        "real": records,
        "surge": records.withColumn("consumption", surge),
    }.items():
        errors = replenishment.backtest_reconciliation(
            df, *dimensions, f"{tmp_path}/{name}"
        )
        base_forecasts = spark.read.parquet(f"{tmp_path}/{name}/bases")
        results.append(
            base_forecasts.where(col("target_month") <= last_month).drop("actual")
        )
    assert errors.count() == 6 * 2 * 5
    assert_rows_equal(*results)


@pytest.mark.parametrize(
    "query", [forecasts.service_level_tradeoff, forecasts.reconciliation_backtest]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

"""Tests for demand features and per-product boosted models."""

import random
from fractions import Fraction
from statistics import fmean

import pytest
from pyspark.sql.functions import median

from stocklens import schemas
from stocklens.forecasting import tuning
from stocklens.queries import forecasts, marts
from tests.helpers import assert_rows_equal, column, make_df, month

LINEAR_DEMAND = [100 + 10 * i for i in range(24)]


def make_product_monthly_df(spark, **demand: list[int]):
    rows = [
        {
            "product_id": name,
            "product_name": name,
            "month": month(offset),
            "total_consumption": units,
        }
        for name, values in demand.items()
        for offset, units in enumerate(values)
    ]
    return make_df(spark, rows, schemas.MART_SCHEMAS["product_monthly"])


def generate_noisy_demand(seed: int, length: int = 36, scale: int = 100) -> list[int]:
    rng = random.Random(seed)
    return [rng.randint(-scale // 10, scale) for _ in range(length)]


def fit_reference_tree(
    rows: list[tuple[list, float]], depth: int, feature_order: list[int]
):
    """Fit a regression tree by trying every split in exact arithmetic, keeping the first on ties."""

    def squared_error(samples: list) -> Fraction:
        values = [Fraction(target) for _, target in samples]
        return sum(value * value for value in values) - sum(values) ** 2 / len(values)

    best_error, best_split = squared_error(rows), None
    for feature in feature_order if depth else []:
        values = sorted({x[feature] for x, _ in rows})
        for lower, upper in zip(values, values[1:]):
            left = [row for row in rows if row[0][feature] <= lower]
            right = [row for row in rows if row[0][feature] > lower]
            if (error := squared_error(left) + squared_error(right)) < best_error:
                best_error = error
                best_split = (feature, (lower + upper) / 2, left, right)
    if best_split is None:
        return lambda x: fmean(target for _, target in rows)
    feature, threshold, *subsets = best_split
    left_tree, right_tree = (
        fit_reference_tree(subset, depth - 1, feature_order) for subset in subsets
    )
    return lambda x: right_tree(x) if x[feature] > threshold else left_tree(x)


def test_held_out_accuracy(spark, medium_dir):
    rows = forecasts.boosted_backtest_all_products(spark, medium_dir).toPandas()
    assert len(rows) == 6 * forecasts.naive_backtest(spark, medium_dir).count()
    median_errors = (
        rows[["prediction", "naive"]].sub(rows.actual, axis=0).abs().median()
    )
    assert median_errors.prediction < 1.5 * median_errors.naive


def test_forecast_summary_matches_stored_results(spark, awkward_dir, tmp_path):
    results = marts.forecast_top_products(spark, awkward_dir, str(tmp_path)).toPandas()
    assert len(results) > 5 and results.mape_model.is_monotonic_increasing
    mape_model = results.mape_model.mean()
    mape_naive = results.mape_naive.mean()
    expected = (
        len(results),
        mape_model,
        mape_naive,
        results.improvement.mean(),
        1 - mape_model / mape_naive,
    )
    assert_rows_equal(forecasts.forecast_summary(spark, awkward_dir), [expected])


def test_tuning_selects_model_matching_demand_pattern(spark):
    yearly_pattern = generate_noisy_demand(5, 12)
    demand = make_product_monthly_df(
        spark,
        flat=[7] * 30,
        yearly=yearly_pattern * 3,
        rising=LINEAR_DEMAND,
        short=LINEAR_DEMAND[:23],
    )
    best_models = tuning.select_best_models(tuning.score_models(demand))
    metric_cols = ["n_tested", "mae", "next_forecast", "holdout_improvement"]
    assert_rows_equal(
        best_models.select("product_id", "model", *metric_cols),
        [
            ("flat", "previous month", 12, 0.0, 7.0, None),
            ("yearly", "a year ago", 12, 0.0, float(yearly_pattern[0]), 1.0),
            ("rising", "trend and yearly wave", 4, 0.0, 340.0, None),
            ("short", "trend and yearly wave", 11, 0.0, 330.0, 1.0),
        ],
    )


def test_tuning_selects_best_model_for_available_history(spark):
    scores = tuning.score_models(
        make_product_monthly_df(spark, one=[4], six=[0, 6] * 3, long=LINEAR_DEMAND)
    ).cache()
    best_models = tuning.select_best_models(scores).where("product_id != 'long'")
    assert_rows_equal(
        best_models.select(
            "product_id", "model", "n_tested", "mae", "forecast_month", "next_forecast"
        ),
        [
            ("one", "previous month", 0, None, month(1), 4.0),
            ("six", "last 3", 3, 4.0, month(6), 4.0),
        ],
    )
    default_model_scores = scores.where("model = '100 trees, depth 4, rate 0.1'")
    assert_rows_equal(
        default_model_scores.select("product_id", "forecast_month"),
        [("long", month(24))],
    )


def test_top_product_mape_is_comparable_to_naive_baseline(spark, medium_dir):
    results = marts.forecast_top_products(spark, medium_dir)
    mape_model, mape_naive = results.agg(
        median("mape_model"), median("mape_naive")
    ).first()
    assert mape_model < 1.5 * mape_naive

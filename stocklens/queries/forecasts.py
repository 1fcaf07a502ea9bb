"""Demand forecasts, stockout predictions and their backtests."""

from pyspark.sql import DataFrame, SparkSession

from stocklens.forecasting import (
    backtest,
    classical,
    features,
    intermittent,
    seasons,
    tuning,
)
from stocklens.operators import demand, policies, rollups
from stocklens.plans import forecasts, replenishment
from stocklens.sources.formats import stored
from stocklens.sources.inputs import InputTables
from stocklens.sources.workspace import resolve_output_dir


def _product_series(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return rollups.product_monthly(inputs.records, inputs.products)


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by all-time consumption, which the forecast stage models."""
    return features.top_products(_product_series(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, rolling and calendar demand features per product, with a train/test split."""
    return features.forecast_features(_product_series(spark, data_dir))


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error of repeating the previous month's demand, for every product with enough history."""
    return backtest.naive_backtest(_product_series(spark, data_dir))


def boosted_backtest_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from one boosted model per product, for all products."""
    return backtest.boosted_backtest(_product_series(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean backtest errors and improvements for the top 20 products by consumption."""
    return backtest.forecast_summary(
        backtest.forecast_results(_product_series(spark, data_dir))
    )


def tune_forecast_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest several model families, then write all scores and the best model per product."""
    folder = f"{resolve_output_dir(spark, out_dir)}/model_search"
    scores = stored(
        tuning.score_models(_product_series(spark, data_dir)), f"{folder}/scores"
    )
    return stored(tuning.select_best_models(scores), f"{folder}/best_models")


def trend_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's demand per product from a linear trend and yearly seasonality."""
    inputs = InputTables(spark, data_dir)
    return classical.trend_season_forecast(inputs.records, inputs.products)


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand by exponential smoothing, using each pair's best-fitting smoothing factor."""
    return classical.smoothed_demand_forecast(InputTables(spark, data_dir).records)


def slow_mover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pairs with intermittent demand from their demand frequency and size."""
    return intermittent.slow_mover_forecast(InputTables(spark, data_dir).records)


def slow_mover_reorder_points(
    spark: SparkSession, data_dir: str, service_level: float = 0.95
) -> DataFrame:
    """Compute reorder points and their historical coverage for pairs with intermittent demand."""
    inputs = InputTables(spark, data_dir)
    return intermittent.slow_mover_reorder_points(
        inputs.records, inputs.products, service_level
    )


def forecast_coming_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each active product's national demand forecast for the next three months."""
    inputs = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/national_forecast"
    return forecasts.forecast_national_demand(inputs.records, inputs.products, folder)


def pooled_district_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save one demand model for all pairs, and backtest it on the last six months."""
    folder = f"{resolve_output_dir(spark, out_dir)}/district_forecast"
    return forecasts.backtest_pooled_model(*InputTables(spark, data_dir).star, folder)


def forecast_driven_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Size each pair's order from next month's forecast instead of last month's consumption."""
    folder = f"{resolve_output_dir(spark, out_dir)}/forecast_orders"
    return forecasts.order_from_forecast(*InputTables(spark, data_dir).star, folder)


def safety_stock_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute each pair's safety stock and reorder point for its lead time at ``service_level``."""
    inputs = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/safety_stock"
    return replenishment.plan_safety_stock(*inputs.star, folder, service_level)[0]


def safety_stock_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service_level: float = 0.95,
) -> DataFrame:
    """Report how often the reorder points covered demand in the holdout period, by lead time."""
    inputs = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/safety_stock"
    coverage = replenishment.plan_safety_stock(*inputs.star, folder, service_level)[1]
    return coverage.orderBy("lead_months")


def orders_against_shortage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget_fcfa: int | None = None,
) -> DataFrame:
    """Allocate a budget to the units most likely to be needed, minimizing expected shortage."""
    inputs = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/shortage_orders"
    return replenishment.plan_min_shortage_orders(*inputs.star, folder, budget_fcfa)


def service_level_tradeoff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate shortages and stock value at each service level over the last year."""
    inputs = InputTables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, out_dir)}/service_levels"
    outcomes = replenishment.simulate_service_levels(*inputs.star, folder)
    return policies.service_inventory_tradeoff(outcomes, inputs.products).orderBy(
        "criticality", "policy"
    )


def reconciled_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile next month's forecasts so that district forecasts sum to the national forecast."""
    folder = f"{resolve_output_dir(spark, out_dir)}/reconciliation"
    return replenishment.reconcile_forecasts(*InputTables(spark, data_dir).star, folder)


def reconciliation_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the errors of bottom-up, top-down and weighted reconciliation per holdout month."""
    folder = f"{resolve_output_dir(spark, out_dir)}/reconciliation_backtest"
    errors = replenishment.backtest_reconciliation(
        *InputTables(spark, data_dir).star, folder
    )
    return errors.orderBy("target_month", "level", "method")


def predict_next_month_stockout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the stockout model and write each pair's stockout probability for next month."""
    folder = f"{resolve_output_dir(spark, out_dir)}/stockout_prediction"
    return forecasts.predict_stockouts(*InputTables(spark, data_dir).star, folder)


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six groups by seasonal demand profile for joint planning."""
    inputs = InputTables(spark, data_dir)
    totals = demand.monthly_product_totals(inputs.records, inputs.products)
    return seasons.cluster_profiles(seasons.build_seasonal_profiles(totals))

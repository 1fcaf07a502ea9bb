"""Queries for alerts, recommended orders and alert history."""

from pyspark.sql import DataFrame, SparkSession

from stocklens.functions.risk import MEDIUM
from stocklens.operators import alert_history, alerts, allocation
from stocklens.operators.records import enrich
from stocklens.plans import exports
from stocklens.session import cached
from stocklens.sources.inputs import InputTables
from stocklens.sources.workspace import resolve_output_dir


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's shortage alerts and order quantities, sorted by urgency."""
    return alerts_at_level(spark, data_dir, level=None)


def alerts_at_level(
    spark: SparkSession, data_dir: str, level: str | None = MEDIUM
) -> DataFrame:
    """Return the latest month's alerts, filtered by risk level."""
    return alerts.alerts_at_level(
        alerts.build_alerts(enrich(*InputTables(spark, data_dir).star)), level
    )


def alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest month's High alerts, Medium alerts and High alerts on vital products."""
    return alerts.alert_counts(
        alerts.build_alerts(enrich(*InputTables(spark, data_dir).star))
    )


def critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most urgent alerts on vital products, with recommended orders."""
    return alerts.critical_alerts(
        alerts.build_alerts(enrich(*InputTables(spark, data_dir).star))
    )


def district_action_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most urgent alerts on vital products for each district."""
    inputs = InputTables(spark, data_dir)
    return alerts.district_action_lists(
        alerts.build_alerts(enrich(*inputs.star)), inputs.districts
    )


def reorder_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost of the latest month's recommended orders by category and criticality."""
    inputs = InputTables(spark, data_dir)
    return alerts.reorder_budget(alerts.priced_orders(inputs.records, inputs.products))


def orders_within_budget(
    spark: SparkSession, data_dir: str, budget_fcfa: int | None = None
) -> DataFrame:
    """Allocate a budget (default: half the total order cost) across orders to maximize benefit."""
    inputs = InputTables(spark, data_dir)
    needs = allocation.weighted_needs(
        alerts.priced_orders(inputs.records, inputs.products)
    )
    return allocation.fund_orders(needs, budget_fcfa)


def orders_within_district_budgets(
    spark: SparkSession, data_dir: str, budget_fcfa: int | None = None
) -> DataFrame:
    """Allocate a budget across districts by population, then across each district's orders."""
    inputs = InputTables(spark, data_dir)
    orders = alerts.priced_orders(inputs.records, inputs.products)
    with cached(allocation.weighted_needs(orders)) as needs:
        budgets = allocation.budgets_by_population(needs, inputs.districts, budget_fcfa)
        return allocation.fund_orders_by(needs, budgets, "district_id")


def budget_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the achievable benefit and the marginal benefit per FCFA at each budget level."""
    inputs = InputTables(spark, data_dir)
    needs = allocation.weighted_needs(
        alerts.priced_orders(inputs.records, inputs.products)
    )
    return allocation.budget_frontier(needs)


def export_district_order_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each district's priced reorder list as CSV for the supplier."""
    path = f"{resolve_output_dir(spark, out_dir)}/order_lists"
    return exports.export_order_lists(*InputTables(spark, data_dir).star, path)


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score, risk level and reorder quantity for every record across all months."""
    return alert_history.risk_score_history(InputTables(spark, data_dir).records)


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts month over month as new, ongoing, resolved or no longer reported."""
    return alert_history.alert_changes(InputTables(spark, data_dir).records)


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well each risk score threshold predicts the next month's stockouts."""
    return alert_history.alert_threshold_backtest(InputTables(spark, data_dir).records)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive stockout months per pair, with duration, unmet demand and outcome."""
    return alert_history.stockout_episodes(InputTables(spark, data_dir).records)

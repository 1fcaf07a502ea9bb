"""Inventory and demand planning queries."""

from pyspark.sql import DataFrame, SparkSession

from stocklens.forecasting import level_shifts
from stocklens.operators import (
    demand,
    inventory,
    joint_stockouts,
    policies,
    redistribution,
)
from stocklens.sources.inputs import InputTables


def last_known_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest known stock and value, including pairs that stopped reporting."""
    inputs = InputTables(spark, data_dir)
    return inventory.last_known_stock(inputs.records, inputs.products)


def early_stockout_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs projected to run out within seven days or before a new order can arrive."""
    inputs = InputTables(spark, data_dir)
    return inventory.early_stockout_warnings(inputs.records, inputs.products)


def expiry_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantity and value of stock that would expire unused at recent demand."""
    inputs = InputTables(spark, data_dir)
    return inventory.expiry_risk(inputs.records, inputs.products)


def carried_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's monthly running stock balance and the reported stock's drift from it."""
    return inventory.carried_stock_balance(InputTables(spark, data_dir).records)


def stock_redistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from districts with over two months of stock to the nearest with a stockout."""
    inputs = InputTables(spark, data_dir)
    return redistribution.stock_redistribution(inputs.records, inputs.districts)


def reorder_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert-based reorder policy and monthly top-ups on each pair's demand history."""
    inputs = InputTables(spark, data_dir)
    return policies.reorder_policy_backtest(inputs.records, inputs.products)


def top_joint_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-category product pairs and triples whose stockouts co-occur most often."""
    inputs = InputTables(spark, data_dir)
    return joint_stockouts.top_joint_stockouts(inputs.records, inputs.products)


def product_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year demand growth per product, by calendar month."""
    inputs = InputTables(spark, data_dir)
    return demand.product_yoy_growth(
        demand.monthly_product_totals(inputs.records, inputs.products)
    )


def abc_ven_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by share of the last year's spending (ABC) and by criticality (VEN)."""
    inputs = InputTables(spark, data_dir)
    return demand.abc_ven_classes(inputs.records, inputs.products)


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers against each pair's recent demand, such as outbreaks or data entry errors."""
    return demand.demand_spikes(InputTables(spark, data_dir).records)


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each pair's demand history into stable periods separated by level shifts."""
    return level_shifts.detect_level_shifts(InputTables(spark, data_dir).records)


def rainfall_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between rainfall and demand for each pair."""
    inputs = InputTables(spark, data_dir)
    return demand.rainfall_demand_correlation(inputs.records, inputs.products)

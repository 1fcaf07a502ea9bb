"""Stockout alerts and recommended orders for the latest month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    row_number,
    try_divide,
)

from stocklens import schemas
from stocklens.functions import risk
from stocklens.functions.aggregates import total
from stocklens.functions.risk import HIGH, MEDIUM, DEFAULT_POLICY, RiskPolicy
from stocklens.operators.joins import inner_join_dimensions, with_districts
from stocklens.operators.months import filter_latest_month
from stocklens.operators.ordering import top_n_ranked, salted_sort
from stocklens.operators.records import with_stock_measures
from stocklens.schemas import PAIR_KEY, VITAL

ACTION_METRIC_COLUMNS = [
    "current_stock",
    "days_of_stock",
    "risk_score",
    "recommended_order",
]


def with_risk_columns(
    records: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``risk_score``, ``risk_level`` and ``recommended_order`` to rows with stock measures."""
    score = risk.risk_score(
        col("fill_rate"), col("stockout"), col("days_of_stock"), policy
    )
    score_col = col("risk_score")
    order = risk.recommended_order(
        score_col, col("consumption"), col("stock_end"), policy
    )
    return records.withColumn("risk_score", score).withColumns(
        {"risk_level": risk.risk_level(score_col, policy), "recommended_order": order}
    )


def score_records(records: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add stock measures and risk columns, scoring each record independently."""
    return with_risk_columns(with_stock_measures(records), policy)


def build_alerts(
    enriched: DataFrame, policy: RiskPolicy = DEFAULT_POLICY, as_of: date | None = None
) -> DataFrame:
    """Return the latest month's records that score above the alert threshold, unsorted.

    An alert describes a shortage that has happened; it is not a prediction.
    """
    return (
        with_risk_columns(filter_latest_month(enriched, as_of), policy)
        .where(col("risk_score") > policy.alert_above)
        .withColumnsRenamed({"name": "district_name", "stock_end": "current_stock"})
        .select(schemas.MART_SCHEMAS["alerts"].names)
    )


def sort_by_urgency(alerts: DataFrame) -> DataFrame:
    """Sort alerts by descending score."""
    return salted_sort(alerts, desc("risk_score"))


def alerts_at_level(alerts: DataFrame, level: str | None = None) -> DataFrame:
    """Return alerts with the most urgent first, optionally filtered to one risk level."""
    filtered = alerts if level is None else alerts.where(col("risk_level") == level)
    return sort_by_urgency(filtered)


def _is_critical() -> Column:
    return (col("risk_level") == HIGH) & (col("criticality") == VITAL)


def _action_sort_order() -> list[Column]:
    tie_breakers = [*PAIR_KEY, "current_stock", "recommended_order", "days_of_stock"]
    return [desc("risk_score"), *map(asc_nulls_last, tie_breakers)]


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Return one row counting High alerts, Medium alerts and High alerts on vital products."""
    return alerts.agg(
        count_if(col("risk_level") == HIGH).alias("n_high"),
        count_if(col("risk_level") == MEDIUM).alias("n_medium"),
        count_if(_is_critical()).alias("n_high_vital"),
    )


def critical_alerts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most urgent High alerts on vital products."""
    critical = alerts.where(_is_critical()).select(
        "product_id",
        "product_name",
        "district_id",
        "district_name",
        *ACTION_METRIC_COLUMNS
    )
    return top_n_ranked(critical, _action_sort_order(), n)


def district_action_lists(
    alerts: DataFrame, districts: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` critical alerts and the total critical count for each of ``districts``.

    The count is aggregated separately so that the window only ranks. Spark can then limit it to
    ``n`` rows per district before the shuffle, so a large district never overloads a single task.
    """
    critical = alerts.where(_is_critical())
    rank = row_number().over(
        Window.partitionBy("district_id").orderBy(*_action_sort_order())
    )
    top_alerts = critical.withColumn("rank_no", rank).where(col("rank_no") <= n)
    counts = critical.groupBy("district_id").agg(count("*").alias("n_critical"))
    matched_counts = with_districts(counts, districts.select("district_id"), "inner")
    label_cols = [
        "district_id",
        "district_name",
        "rank_no",
        "product_id",
        "product_name",
    ]
    return top_alerts.join(matched_counts, "district_id").select(
        *label_cols, *ACTION_METRIC_COLUMNS, "n_critical"
    )


def priced_orders(
    records: DataFrame, products: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest month's orders for known products, with cost and product attributes.

    Each product-district pair uses its maximum recommended quantity, so duplicate records never
    inflate an order.
    """
    orders = (
        score_records(filter_latest_month(records).dropna(subset=PAIR_KEY), policy)
        .where(col("recommended_order") > 0)
        .groupBy(PAIR_KEY)
        .agg(F.max("recommended_order").alias("order_units"))
    )
    cost = col("order_units") * col("unit_cost_fcfa")
    return inner_join_dimensions(orders, products).withColumn("order_value_fcfa", cost)


def reorder_budget(orders: DataFrame) -> DataFrame:
    """Sum :func:`priced_orders` by category and criticality, with each line's share of the cost."""
    budget_lines = orders.groupBy("category", "criticality").agg(
        count("*").alias("n_orders"),
        count_distinct("product_id").alias("n_products"),
        F.sum("order_units").alias("order_units"),
        total("order_value_fcfa").alias("budget_fcfa"),
        count_if(isnull("unit_cost_fcfa")).alias("n_unpriced"),
    )
    # The unpartitioned window is safe because it only runs over the aggregated budget lines.
    total_budget = F.sum("budget_fcfa").over(Window.partitionBy())
    return budget_lines.withColumn(
        "budget_share", try_divide("budget_fcfa", total_budget)
    )

"""Warehouse reports over the records of products in the product master.

They follow SQL conventions: a sum without values is null, and halves round away from zero. The
latest month is determined before unmatched products are filtered out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
)

from stocklens.functions import stock
from stocklens.functions.numeric import growth_rate, round_mean_half_up
from stocklens.functions.risk import criticality_rank
from stocklens.operators import tallies
from stocklens.operators.joins import inner_join_dimensions
from stocklens.operators.months import by_calendar_month, filter_latest_month
from stocklens.schemas import VITAL


def _total_value() -> Column:
    return F.sum(stock.consumption_value(col("consumption"), col("unit_cost_fcfa")))


def _count_vital_stockouts() -> Column:
    return count_if((col("stockout") == 1) & (col("criticality") == VITAL))


def snapshot_kpis(records: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise the latest month in one row. Here an unknown fill rate defaults to 1."""
    fill_rate = coalesce(stock.record_fill_rate(), lit(1.0))
    return (
        inner_join_dimensions(filter_latest_month(records), products)
        .groupBy("month")
        .agg(
            count_distinct("product_id").alias("n_products"),
            count_distinct("district_id").alias("n_districts"),
            F.sum("consumption").alias("total_consumption"),
            _total_value().alias("total_value_fcfa"),
            F.round(avg(fill_rate), 3).alias("avg_fill_rate"),
            F.round(avg("stockout"), 3).alias("stockout_rate"),
            _count_vital_stockouts().alias("critical_stockouts"),
        )
    )


def district_ranking(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Rank districts, keyed by name and population, by stockout rate in the latest month."""
    return (
        inner_join_dimensions(filter_latest_month(records), products, districts)
        .groupBy(col("name").alias("district_name"), col("pop").alias("population"))
        .agg(
            count("*").alias("total_records"),
            F.sum("stockout").alias("stockout_count"),
            F.round(avg("stockout"), 3).alias("stockout_rate"),
            _count_vital_stockouts().alias("vital_stockouts"),
            _total_value().alias("total_value_fcfa"),
        )
        .orderBy(desc("stockout_rate"), "district_name", "population")
    )


def with_yoy(monthly: DataFrame) -> DataFrame:
    """Compare each month's ``total_consumption`` with the value twelve *rows* earlier.

    ``monthly`` has one row per month, so the unpartitioned window stays small.
    """
    prior_year = lag("total_consumption", 12).over(Window.orderBy("month"))
    yoy_growth = F.round(growth_rate(col("total_consumption"), prior_year), 3)
    return monthly.withColumns(
        {"consumption_yoy": prior_year, "yoy_growth": yoy_growth}
    )


def monthly_trend(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return national consumption, value, stockout rate and YoY growth per calendar month."""
    per_product = tallies.aggregate_records(
        records.dropna(subset="month"), "product_id", "month"
    )
    monthly = (
        by_calendar_month(
            tallies.with_value(inner_join_dimensions(per_product, products))
        )
        .groupBy("month")
        .agg(
            F.sum("units").alias("total_consumption"),
            F.sum("value").alias("total_value"),
            F.round(tallies.stockout_rate(), 3).alias("stockout_rate"),
        )
    )
    return with_yoy(monthly).orderBy("month")


def sort_by_criticality(at_risk: DataFrame) -> DataFrame:
    """Sort by criticality (vital, then essential), then by districts in stockout, descending."""
    rank = criticality_rank(col("criticality"))
    return at_risk.orderBy(rank, desc("districts_in_stockout"), "product_id")


def products_at_risk(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return products with at least one stockout in the latest month, most critical first."""
    days_of_stock = stock.cover_days(col("stock_end"), col("consumption"))
    stockouts = (
        filter_latest_month(records)
        .groupBy("product_id")
        .agg(
            F.sum("stockout").alias("districts_in_stockout"),
            round_mean_half_up(avg(days_of_stock), 1).alias("avg_days_of_stock"),
            F.sum("consumption").alias("total_demand"),
        )
        .where(col("districts_in_stockout") > 0)
    )
    labels = products.select("product_id", "product_name", "criticality", "category")
    return sort_by_criticality(labels.join(stockouts, "product_id"))

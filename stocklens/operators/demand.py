"""Demand analysis: growth, spikes, rainfall correlation and ABC/VEN classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from stocklens.functions.dates import month_index
from stocklens.functions.numeric import widen_integer, growth_rate, is_finite
from stocklens.functions.series import (
    row_mean,
    lag_values,
    row_sample_std,
    series_window,
)
from stocklens.operators.joins import inner_join_dimensions
from stocklens.operators.months import by_calendar_month, filter_recent_months
from stocklens.operators.ordering import with_running_totals
from stocklens.operators.records import deduplicate_records
from stocklens.schemas import CRITICALITIES, PAIR_KEY, RECORD_KEY


def monthly_product_totals(records: DataFrame, products: DataFrame) -> DataFrame:
    """Sum non-null consumption per calendar month for each product in ``products``."""
    return (
        by_calendar_month(records.dropna(subset=["month", "consumption"]))
        .groupBy("product_id", "month")
        .agg(F.sum("consumption").alias("total_consumption"))
        .join(products.select("product_id"), "product_id")
    )


def demand_histories(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per pair with ``n_points`` deduplicated months of non-negative consumption.

    ``points`` is a sorted array of ``month``, ``consumption`` and ``extra_cols``, bounded by the
    month count. Deduplication partitions the pairs across all cores for the downstream loop.
    """
    points = sort_array(collect_list(struct("month", "consumption", *extra_cols)))
    return (
        deduplicate_records(records)
        .where(col("consumption") >= 0)
        .groupBy(PAIR_KEY)
        .agg(count("*").alias("n_points"), points.alias("points"))
    )


def product_yoy_growth(totals: DataFrame) -> DataFrame:
    """Compare :func:`monthly_product_totals` with exactly 1 and 12 calendar months earlier."""
    product_window = Window.partitionBy("product_id").orderBy("index")
    units = col("total_consumption")
    month_ago = F.max(units).over(product_window.rangeBetween(-1, -1))
    year_ago = F.max(units).over(product_window.rangeBetween(-12, -12))
    return (
        totals.withColumn("index", month_index("month"))
        .withColumns(
            {"previous_month_total": month_ago, "previous_year_total": year_ago}
        )
        .withColumn("mom_growth", growth_rate(units, col("previous_month_total")))
        .withColumn("yoy_growth", growth_rate(units, col("previous_year_total")))
        .drop("index")
    )


def abc_ven_classes(
    records: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by share of the last 12 months' spending (ABC) and by criticality (VEN).

    A product is in class A if higher-spend products account for under ``a_percent`` of the total.
    """
    spending = (
        filter_recent_months(records, 12)
        .groupBy("product_id")
        .agg(F.sum("consumption").alias("units"))
        .join(products, "product_id")
        .withColumn("value_fcfa", col("units") * col("unit_cost_fcfa"))
        .where(col("value_fcfa") > 0)
        .select("product_id", "criticality", "value_fcfa")
        .withColumns({"spent": widen_integer("value_fcfa"), "products": lit(1)})
    )
    sort_order = [desc("value_fcfa"), asc("product_id")]
    prior_spend = col("running_spent") - col("spent")
    total_spend = col("overall_spent")
    abc_class = (
        when(prior_spend * 100 < total_spend * a_percent, "A")
        .when(prior_spend * 100 < total_spend * b_percent, "B")
        .otherwise("C")
    )
    criticality = col("criticality")
    return with_running_totals(spending, sort_order, "spent", "products").select(
        "product_id",
        "value_fcfa",
        col("running_products").alias("rank_no"),
        (col("running_spent").cast("double") / total_spend).alias("cumulative_share"),
        abc_class.alias("abc_class"),
        when(criticality.isin(*CRITICALITIES), criticality.substr(1, 1)).alias(
            "ven_class"
        ),
    )


def demand_spikes(
    records: DataFrame, window_size: int = 6, z_threshold: float = 4.0
) -> DataFrame:
    """Return months whose absolute z-score exceeds ``z_threshold``.

    The z-score is computed against the pair's preceding ``window_size`` values.
    """
    lags = lag_values("consumption", window_size, series_window(*PAIR_KEY))
    lag_cols = {f"earlier_{i}": lag for i, lag in enumerate(lags)}
    values = [col(name) for name in lag_cols]
    mean_col = f"roll_mean_{window_size}"
    std_col = f"roll_std_{window_size}"
    return (
        deduplicate_records(records)
        .dropna(subset="consumption")
        .withColumns(lag_cols)
        .withColumn(mean_col, row_mean(values))
        .withColumn(std_col, row_sample_std(values, col(mean_col)))
        .withColumn("z_score", try_divide(col("consumption") - col(mean_col), std_col))
        .where(F.abs("z_score") > z_threshold)
        .withColumn("z_score", F.round("z_score", 6))
        .where(F.abs("z_score") > z_threshold)
        .select(*RECORD_KEY, "consumption", mean_col, std_col, "z_score")
    )


def rainfall_demand_correlation(
    records: DataFrame, products: DataFrame, min_points: int = 12
) -> DataFrame:
    """Compute each pair's rainfall-demand correlation and regression slope in units per mm."""
    rain = col("rainfall_mm")
    units = col("consumption")
    rain_varies = F.min(rain) < F.max(rain)
    units_vary = F.min(units) < F.max(units)
    covariance = covar_pop(rain, units)
    correlation = try_divide(covariance, sqrt(var_pop(rain) * var_pop(units)))
    slope = when(units_vary, try_divide(covariance, var_pop(rain))).otherwise(0.0)
    fits = (
        deduplicate_records(records)
        .where(units.isNotNull() & is_finite(rain))
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("n_points"),
            when(rain_varies & units_vary, F.round(correlation, 6)).alias(
                "correlation"
            ),
            when(rain_varies, F.round(slope, 6)).alias("units_per_mm"),
        )
        .where(col("n_points") >= min_points)
    )
    enriched = inner_join_dimensions(fits, products)
    return enriched.select(
        *PAIR_KEY, "category", "n_points", "correlation", "units_per_mm"
    )

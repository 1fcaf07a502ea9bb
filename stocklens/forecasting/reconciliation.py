"""Hierarchical reconciliation: make each product's district forecasts sum to its national forecast.

The two levels are forecast independently, so they disagree. Weighted least squares reconciles
them, adjusting each forecast in proportion to its error variance as estimated from backtests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from stocklens.forecasting.pooled import size_band
from stocklens.operators.joins import lookup

# Cap relative errors so that a single data entry error does not dominate a series' variance.
MAX_RELATIVE_ERROR = 2.0
# Each series is shrunk towards its size bucket's mean with this many pseudo-observations, and each
# bucket towards this squared relative error with one. This keeps every variance positive, even
# without backtests.
PRIOR_BACKTEST_COUNT = 4
PRIOR_SQUARED_ERROR = 0.25


def with_variances(
    forecasts_df: DataFrame,
    backtests_df: DataFrame,
    keys: list[str],
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each forecast's error ``variance``, estimated from backtests that have an ``actual``.

    Errors are relative to the forecast, so the variance scales with a series' seasonality. Each
    forecast uses only the backtests that match it on ``scope_cols``, which should be
    low-cardinality columns such as the month.
    """
    keys = [*keys, *scope_cols]
    bucket_keys = ["band", *scope_cols]
    rel_error = F.abs(col("actual") - col("forecast")) / (col("forecast") + 1)
    # Decimal sums are order-independent, which keeps the weights deterministic across runs.
    sq_error = (least(rel_error, lit(MAX_RELATIVE_ERROR)) ** 2).cast("decimal(8, 6)")
    errors_df = backtests_df.select(
        *keys, size_band().alias("band"), sq_error.alias("squared")
    )
    sse = F.sum("squared").cast("double")
    n_tests = count("*")
    series_stats_df = errors_df.groupBy(keys).agg(
        sse.alias("squares"), n_tests.alias("n_tests")
    )
    bucket_mse = (sse + PRIOR_SQUARED_ERROR) / (n_tests + 1)
    # Broadcast to avoid skew: there are few log-scale buckets, so a shuffle would use few tasks.
    bucket_stats_df = broadcast(
        errors_df.groupBy(bucket_keys).agg(bucket_mse.alias("usual"))
    )
    prior_sse = coalesce("usual", lit(PRIOR_SQUARED_ERROR)) * PRIOR_BACKTEST_COUNT
    rel_mse = (zeroifnull("squares") + prior_sse) / (
        zeroifnull("n_tests") + PRIOR_BACKTEST_COUNT
    )
    return (
        lookup(
            forecasts_df.withColumn("band", size_band()), bucket_stats_df, bucket_keys
        )
        .join(series_stats_df, keys, "left")
        .select(
            *forecasts_df.columns,
            (rel_mse * (col("forecast") + 1) ** 2).alias("variance")
        )
    )


def reconcile(base_df: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Add the non-negative ``forecast`` nearest to ``base_forecast``, weighted by ``1 / variance``.

    Each product has one row per district and one national row with a null ``district_id``. At the
    optimum, every district is adjusted by the same multiplier times its variance, clipped at 0,
    and the national forecast moves in the opposite direction. For a given active set of districts
    above 0, the multiplier has a closed form. Districts reach 0 in order of base over variance,
    and the total is convex in the multiplier, so the solution is the minimum of the closed forms
    along that ordering.

    Each group of ``scope_cols`` values, such as the month, is reconciled independently.
    """
    product_window = Window.partitionBy("product_id", *scope_cols)
    is_national = isnull("district_id")
    base = col("base_forecast")
    variance = col("variance")
    ordered_window = product_window.orderBy(
        ~is_national, (base / variance).desc(), "district_id"
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    discrepancy = F.sum(when(is_national, base).otherwise(-base)).over(running_window)
    adjusted = greatest(base + variance * F.min("multiple").over(full_window), lit(0.0))
    return (
        base_df.withColumn(
            "multiple", discrepancy / F.sum(variance).over(running_window)
        )
        .withColumn("part", when(~is_national, adjusted))
        .select(
            *base_df.columns,
            coalesce("part", F.sum("part").over(full_window)).alias("forecast")
        )
    )


def evaluate_reconciliation_methods(base_df: DataFrame) -> DataFrame:
    """Score each reconciliation method against ``actual``, per ``target_month`` and level.

    ``bottom_up`` sums the district forecasts, ``top_down`` allocates the national forecast in
    proportion to them, and ``weighted`` is :func:`reconcile`. ``base`` and ``last_month`` are
    baselines. Series without a valid ``actual`` are included in the sums but are not scored.
    """
    window = Window.partitionBy("product_id", "target_month")
    base = col("base_forecast")
    is_national = isnull("district_id")
    district_base = when(~is_national, base)
    district_sum = F.sum(district_base).over(window)
    national_base = F.max(when(is_national, base)).over(window)
    share = coalesce(
        try_divide(base, district_sum), 1 / count(district_base).over(window)
    )
    methods = {
        "last_month": col("last_consumption").cast("double"),
        "base": base,
        "bottom_up": coalesce(district_base, district_sum),
        "top_down": when(is_national, base).otherwise(national_base * share),
        "weighted": col("forecast"),
    }
    error = col("units") - col("actual")
    return (
        reconcile(base_df, ["target_month"])
        .withColumns(
            methods | {"level": when(is_national, "national").otherwise("district")}
        )
        .where(col("actual") >= 0)
        .unpivot(["target_month", "level", "actual"], list(methods), "method", "units")
        .groupBy("target_month", "level", "method")
        .agg(
            count("*").alias("n_series"),
            F.sum(F.abs(error)).alias("absolute_error"),
            try_divide(F.sum(F.abs(error)), F.sum("actual")).alias("relative_error"),
            try_divide(F.sum(error), F.sum("actual")).alias("relative_bias"),
        )
    )

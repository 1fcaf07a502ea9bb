"""Per-series forecasting models fitted with native Spark expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    get,
    hypot,
    lit,
    month,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from stocklens.functions.dates import month_index
from stocklens.functions.numeric import clip_lower
from stocklens.operators.demand import monthly_product_totals
from stocklens.operators.months import last_calendar_month
from stocklens.operators.records import deduplicate_records
from stocklens.schemas import PAIR_KEY

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))
TIE_TOLERANCE = 1e-9


def _season_angle(date_col: Column) -> Column:
    return month(date_col) * (2 * math.pi / 12)


def trend_season_forecast(
    records_df: DataFrame, products_df: DataFrame, min_months: int = 24
) -> DataFrame:
    """Fit ``level + trend * t + a * sin + b * cos`` to each product's monthly totals.

    ``t`` is 0 in the table's last month, and the seasonal term has a period of one year. A single
    aggregation computes the covariances; detrending them leaves two equations for ``a`` and ``b``.
    For a series spanning more than a year, the fit is unique if it covers at least three distinct
    months of the year.
    """
    angle = _season_angle(col("month"))
    variables = {
        "t": month_index("month") - month_index("last_month"),
        "sin": sin(angle),
        "cos": cos(angle),
        "y": col("total_consumption"),
    }
    names = list(variables)
    cov_pairs = [(a, b) for i, a in enumerate(names[:-1]) for b in names[i:]]
    moments_df = (
        monthly_product_totals(records_df, products_df)
        .withColumn("last_month", last_calendar_month(records_df))
        .withColumns(variables)
        .groupBy("product_id", "last_month")
        .agg(
            count("*").alias("n_months"),
            F.expr("bit_count(bit_or(shiftleft(1, month(month)))) >= 3").alias(
                "is_unique"
            ),
            *(avg(name).alias(f"mean_{name}") for name in names),
            *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in cov_pairs),
        )
        .where(col("n_months") >= min_months)
    )
    detrended_covs = {
        f"{a}_{b}": f"{a}_{b} - try_divide(t_{a} * t_{b}, t_t)"
        for a, b in cov_pairs
        if a != "t"
    }
    solver_steps = [
        detrended_covs,
        {"determinant": "if(is_unique, sin_sin * cos_cos - sin_cos * sin_cos, NULL)"},
        {
            "a": "try_divide(sin_y * cos_cos - cos_y * sin_cos, determinant)",
            "b": "try_divide(cos_y * sin_sin - sin_y * sin_cos, determinant)",
        },
        {"trend": "try_divide(t_y - a * t_sin - b * t_cos, t_t)"},
        {"level": "mean_y - trend * mean_t - a * mean_sin - b * mean_cos"},
    ]
    for step in solver_steps:
        moments_df = moments_df.withColumns(
            {name: F.expr(expr) for name, expr in step.items()}
        )
    next_angle = _season_angle(add_months("last_month", 1))
    seasonal = col("a") * sin(next_angle) + col("b") * cos(next_angle)
    return moments_df.select(
        "product_id",
        "n_months",
        F.round("level", 6).alias("level"),
        F.round("trend", 6).alias("monthly_trend"),
        F.round(hypot("a", "b"), 6).alias("season_amplitude"),
        F.round(clip_lower(col("level") + col("trend") + seasonal, 0.0), 6).alias(
            "forecast"
        ),
    )


def smoothed_demand_forecast(
    records_df: DataFrame,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
    min_points: int = 12,
) -> DataFrame:
    """Forecast each product-district pair with simple exponential smoothing.

    Each monthly series is fitted once per alpha. The alpha with the lowest sum of squared errors
    is selected, with ties going to the smallest.
    """

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state["level"]
            level = state["level"] + alpha * error
            return struct(
                level.alias("level"), (state["sse"] + error * error).alias("sse")
            )

        initial_state = struct(get("demand", 0).alias("level"), lit(0.0).alias("sse"))
        return aggregate("demand", initial_state, update_state)

    alpha_grid = lit(sorted(alphas))
    sorted_points = sort_array(collect_list(struct("month", "consumption")))
    sse_threshold = array_min("fits.sse") * (1 + TIE_TOLERANCE)
    best_pos = array_position(
        transform("fits.sse", lambda sse: sse <= sse_threshold), True
    )
    best_fit = get("fits", "best")
    return (
        deduplicate_records(records_df)
        .dropna(subset="consumption")
        .groupBy(PAIR_KEY)
        .agg(
            count("*").alias("n_points"),
            sorted_points["consumption"].cast("array<double>").alias("demand"),
        )
        .where(col("n_points") >= min_points)
        .withColumn("fits", transform(alpha_grid, fit))
        .withColumn("best", best_pos.cast("int") - 1)
        .select(
            *PAIR_KEY,
            "n_points",
            get(alpha_grid, "best").alias("alpha"),
            best_fit["level"].alias("forecast"),
            sqrt(try_divide(best_fit["sse"], col("n_points") - 1)).alias("rmse"),
        )
    )

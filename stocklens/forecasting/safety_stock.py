"""Reorder points that cover lead-time demand at a service level, using split conformal prediction.

The pooled model forecasts each pair's lead-time demand. Its errors on held-out months are
normalized by each pair's volatility to give conformity scores. The safety margin is the score
quantile at the service level, which requires no distributional assumption. Margins are calibrated
per lead time and size bucket, since errors differ for low-volume and long-lead-time pairs.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    percentile,
    rint,
    size,
    sqrt,
    struct,
    transform,
    try_mod,
    when,
    zeroifnull,
)

from stocklens.forecasting import pooled
from stocklens.functions.dates import MAX_SPAN_MONTHS, month_index
from stocklens.functions.numeric import clip
from stocklens.functions.series import series_window
from stocklens.operators.joins import lookup
from stocklens.schemas import PAIR_KEY

# Fallback order: a pair uses the margin of the first group that has enough scores.
CALIBRATION_GROUPS = (["horizon", "size_band"], ["horizon"], [])
MIN_GROUP_SCORES = 200

# Scores are clipped to this range and rounded up to hundredths to bound each histogram's size.
MAX_SCORE = 100.0
BINS_PER_UNIT = 100

# A distribution is represented by the midpoints of 100 equal-probability bins.
QUANTILE_LEVELS = [(i + 0.5) / 100 for i in range(100)]

# Prior for a pair's volatility: this many pseudo-observations at this deviation from its level.
PRIOR_MONTHS = 4
PRIOR_SPREAD = 0.3


def build_lead_time_examples(series_df: DataFrame) -> DataFrame:
    """Build pooled model examples whose ``actual`` is total demand over the next ``lead_months``.

    ``series_df`` has one row per pair and month. ``actual`` is null unless every month of the lead
    time is present with non-negative consumption. ``target_month`` is the last of those months.
    """
    running_window = series_window(*PAIR_KEY).rowsBetween(Window.unboundedPreceding, 0)
    demand = when(col("consumption") >= 0, col("consumption"))
    running_totals = struct(
        month_index("month").alias("index"),
        count(demand).over(running_window).alias("n_known"),
        zeroifnull(F.sum(demand).over(running_window)).alias("units"),
    )
    horizon = least("lead_months", lit(MAX_SPAN_MONTHS)).cast("int")
    start = col("progress")
    # Order by month index modulo lead time, so the next row is one lead time later if it exists.
    strided_window = Window.partitionBy(PAIR_KEY).orderBy(
        try_mod(start["index"], horizon), "month"
    )
    end = col("later")
    is_complete = (end["index"] - start["index"] == horizon) & (
        end.n_known - start.n_known == horizon
    )
    lead_demand_df = (
        series_df.withColumn("progress", running_totals)
        .withColumn("later", lead(start).over(strided_window))
        .withColumn("lead_demand", when(is_complete, end.units - start.units))
        .drop("progress", "later")
    )
    return pooled.retarget_to_totals(
        pooled.build_examples(lead_demand_df, PAIR_KEY), col("lead_demand"), horizon
    )


def with_error_scale(predictions_df: DataFrame) -> DataFrame:
    """Add ``lead_forecast``, its error ``scale``, and the pair's ``size_band``."""
    sum_squares = sum(zeroifnull(col(name) * col(name)) for name in pooled.LAG_COLUMNS)
    n_months = sum(isnotnull(name).cast("int") for name in pooled.LAG_COLUMNS)
    volatility = sqrt(
        (sum_squares + PRIOR_MONTHS * PRIOR_SPREAD**2) / (n_months + PRIOR_MONTHS)
    )
    return predictions_df.withColumns(
        {
            "lead_forecast": col("forecast") * col("lead_months"),
            "scale": (col("forecast") + 1) * col("lead_months") * volatility,
            "size_band": pooled.size_band(),
        }
    )


def _build_score_histograms(scaled_df: DataFrame) -> DataFrame:
    """Count the scores per histogram bin (``steps``) for each of the ``CALIBRATION_GROUPS``."""
    score = (col("actual") - col("lead_forecast")) / col("scale")
    return (
        scaled_df.where(isnotnull("actual"))
        .withColumn("steps", ceil(clip(score, -MAX_SCORE, MAX_SCORE) * BINS_PER_UNIT))
        .groupingSets(
            [[*keys, "steps"] for keys in CALIBRATION_GROUPS],
            *CALIBRATION_GROUPS[0],
            "steps",
        )
        .count()
    )


def _has_enough_scores() -> Column:
    return (col("n_scores") >= MIN_GROUP_SCORES) | isnull("horizon")


def calibrate(scaled_df: DataFrame, service_level: float) -> DataFrame:
    """Compute the ``margin`` and mean score (``bias``) per calibration group; null keys mean "all".

    Given ``n`` scores, the margin is the score at rank ``ceil((n + 1) * service_level)``. A new
    exchangeable score exceeds it with probability at most ``1 - service_level``. All scores are
    counted, but only their histogram is shuffled.
    """
    if not 0 < service_level < 1:
        raise ValueError("the service level must lie between 0 and 1")
    keys = CALIBRATION_GROUPS[0]
    group_window = Window.partitionBy(CALIBRATION_GROUPS[0])
    return (
        _build_score_histograms(scaled_df)
        .withColumns(
            {
                "rank": F.sum("count").over(group_window.orderBy("steps")),
                "n_scores": F.sum("count").over(group_window),
                "all_steps": F.sum(col("count") * col("steps")).over(group_window),
            }
        )
        .where(col("rank") >= (col("n_scores") + 1) * service_level)
        .where(_has_enough_scores())
        .withColumn("bias", col("all_steps") / col("n_scores") / BINS_PER_UNIT)
        .groupBy(*keys, "n_scores", "bias")
        .agg((F.min("steps") / BINS_PER_UNIT).alias("margin"))
    )


def _join_group_calibration(
    df: DataFrame, calibration_df: DataFrame, fit: Column
) -> DataFrame:
    """Add ``fit`` from each row's most specific calibration group found in ``calibration_df``."""
    for depth, keys in enumerate(CALIBRATION_GROUPS):
        n_non_null_keys = size(array_compact(array(CALIBRATION_GROUPS[0])))
        group_df = calibration_df.where(n_non_null_keys == len(keys)).select(
            *keys, fit.alias(f"fit_{depth}")
        )
        df = (
            lookup(df, group_df, keys)
            if keys
            else df.withColumn("overall", group_df.scalar())
        )
    fit_cols = [
        *(f"fit_{depth}" for depth in range(len(CALIBRATION_GROUPS) - 1)),
        "overall",
    ]
    return df.withColumn("fit", coalesce(*fit_cols)).drop(*fit_cols)


def _demand_at(score: Column) -> Column:
    return F.round(greatest(col("lead_forecast") + score * col("scale"), lit(0.0)), 3)


def with_reorder_points(
    scaled_df: DataFrame, margins_df: DataFrame, service_level: float
) -> DataFrame:
    """Add non-negative ``expected_demand``, ``reorder_point`` and ``safety_stock`` columns.

    Falls back to normally distributed errors when the history is too short to calibrate.
    """
    margin = coalesce("fit.margin", lit(NormalDist().inv_cdf(service_level)))
    return (
        _join_group_calibration(scaled_df, margins_df, struct("margin", "bias"))
        .withColumn("expected_demand", _demand_at(zeroifnull("fit.bias")))
        .withColumn(
            "reorder_point", ceil(greatest(_demand_at(margin), "expected_demand"))
        )
        .withColumn("safety_stock", col("reorder_point") - col("expected_demand"))
        .drop("fit")
    )


def score_quantiles(scaled_df: DataFrame) -> DataFrame:
    """Return each calibration group's error distribution as ``scores`` at ``QUANTILE_LEVELS``."""
    scores = percentile(col("steps") / BINS_PER_UNIT, QUANTILE_LEVELS, col("count"))
    return (
        _build_score_histograms(scaled_df)
        .groupBy(CALIBRATION_GROUPS[0])
        .agg(F.sum("count").alias("n_scores"), scores.alias("scores"))
        .where(_has_enough_scores())
    )


def with_demand_quantiles(scaled_df: DataFrame, quantiles_df: DataFrame) -> DataFrame:
    """Add ``demands``: equally likely lead-time demands in whole units, in ascending order.

    Falls back to normally distributed errors when the history is too short for
    :func:`score_quantiles`.
    """
    scores = coalesce("fit", lit([*map(NormalDist().inv_cdf, QUANTILE_LEVELS)]))
    demands = transform(scores, lambda score: rint(_demand_at(score)).cast("long"))
    return (
        _join_group_calibration(scaled_df, quantiles_df, col("scores"))
        .withColumn("demands", demands)
        .drop("fit")
    )


def coverage_report(reorder_points_df: DataFrame) -> DataFrame:
    """Evaluate reorder points against ``actual`` demand, per lead time and overall (null key)."""
    shortfall = col("actual") - col("reorder_point")
    return (
        reorder_points_df.where(isnotnull("actual"))
        .rollup("lead_months")
        .agg(
            count("*").alias("n_cases"),
            avg((shortfall <= 0).cast("int")).alias("coverage"),
            F.sum(greatest(shortfall, lit(0))).alias("units_short"),
            F.sum(greatest(-shortfall, lit(0))).alias("units_over"),
        )
    )

"""Select a forecasting model for each product using rolling backtests.

The end of each series is split into folds. Every candidate makes one-step-ahead forecasts for each
fold, training only on the points before that fold. An extra fold holds the month after the series
ends, so the best model's forecast is computed in the same pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_size,
    arrays_zip,
    avg,
    bool_and,
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from stocklens.forecasting import features
from stocklens.forecasting.backtest import packed_points, spread_for_fitting
from stocklens.forecasting.boosting import (
    STANDARD_BOOSTING,
    Boosting,
    boosted_predictions,
)
from stocklens.forecasting.features import TARGET

BOOSTING_GRID = (
    Boosting(trees=60, depth=1, rate=0.1),
    Boosting(trees=50, depth=2, rate=0.05),
    Boosting(trees=20, depth=3, rate=0.2),
    STANDARD_BOOSTING,
)
BASELINE = "previous month"
LAST_YEAR_LAGS = np.arange(1, 13)


def _least_squares_weights(with_trend: bool) -> np.ndarray:
    """Return lag weights for a one-step harmonic regression forecast fitted on the last year."""
    time = np.append(0, -LAST_YEAR_LAGS)
    terms = [np.ones(len(time)), np.sin(time * np.pi / 6), np.cos(time * np.pi / 6)]
    design_matrix = np.column_stack([*terms, time] if with_trend else terms)
    return design_matrix[0] @ np.linalg.pinv(design_matrix[1:])


# Formula candidates: weighted means of the last 12 lags, ordered simplest first.
LAG_WEIGHTS = {
    ("naive", BASELINE): LAST_YEAR_LAGS == 1,
    ("naive", "a year ago"): LAST_YEAR_LAGS == 12,
    ("moving average", "last 3"): LAST_YEAR_LAGS <= 3,
    ("moving average", "last 12"): LAST_YEAR_LAGS <= 12,
    ("smoothing", "weight 0.2"): 0.8**LAST_YEAR_LAGS,
    ("smoothing", "weight 0.5"): 0.5**LAST_YEAR_LAGS,
    ("regression", "yearly wave"): _least_squares_weights(with_trend=False),
    ("regression", "trend and yearly wave"): _least_squares_weights(with_trend=True),
}


def _weighted_mean(weights: np.ndarray) -> Column:
    terms = (
        f"{float(weight)}D * lag_{lag}"
        for lag, weight in zip(LAST_YEAR_LAGS, weights)
        if weight
    )
    return expr(" + ".join(terms)) / float(weights.sum())


def _append_next_month(series_df: DataFrame) -> DataFrame:
    """Append a row with a null target for the month after each series ends."""
    point = struct("month", TARGET)
    next_point = struct(add_months("month", 1).alias("month"), lit(None).alias(TARGET))
    points = when(col("is_last"), array(point, next_point)).otherwise(array(point))
    flagged_df = series_df.withColumn("is_last", features.rows_after() == 0)
    return flagged_df.select("product_id", inline(points))


def _build_lag_features(series_df: DataFrame) -> DataFrame:
    """Append the next month, then add lags and formula predictions (null if a lag is missing)."""
    formula_predictions = array(*map(_weighted_mean, LAG_WEIGHTS.values()))
    return (
        _append_next_month(spread_for_fitting(series_df))
        .transform(features.with_lags, LAST_YEAR_LAGS.tolist())
        .withColumns(
            {"n_points": features.series_length() - 1, "later": features.rows_after()}
        )
        .withColumn("by_formula", formula_predictions)
    )


def _predict_with_formulas(
    points_df: DataFrame, folds: int, fold_size: int
) -> DataFrame:
    """Backtest only the formulas, on at most the latest half of series too short for boosting."""
    n_test = least(floor(col("n_points") / 2), lit(folds * fold_size))
    fold = ceil(col("later") / fold_size).cast("int").alias("fold")
    candidates = posexplode("by_formula").alias("candidate", "prediction")
    test_df = points_df.where(col("later") <= n_test)
    return test_df.select("product_id", "n_points", fold, "month", TARGET, candidates)


def _predict_rolling_folds(
    points_df: DataFrame, folds: int, fold_size: int, grid: Sequence[Boosting]
) -> DataFrame:
    """Return one row per test point and candidate. Fold 1 is the latest; fold 0 is next month."""
    packed_df = (
        features.feature_rows(points_df)
        .groupBy("product_id", "n_points")
        .agg(packed_points("by_formula"))
    )
    n_train = array_size("points") - 1 - col("fold") * fold_size
    n_test = when(col("fold") == 0, 1).otherwise(fold_size)
    inputs = F.slice("points.features", 1, n_train + n_test)
    targets = F.slice(f"points.{TARGET}", 1, n_train)
    boosted_cols = {
        f"fit_{i}": boosted_predictions(inputs, targets, cfg)
        for i, cfg in enumerate(grid)
    }
    predictions = concat("point.by_formula", array(*boosted_cols))
    candidates = posexplode(predictions).alias("candidate", "prediction")
    return (
        packed_df.withColumn("fold", explode(sequence(lit(0), lit(folds))))
        .where(n_train >= features.MIN_TRAINING_ROWS)
        .withColumns({"point": F.slice("points", n_train + 1, n_test), **boosted_cols})
        .select(
            "product_id", "n_points", "fold", inline(arrays_zip("point", *boosted_cols))
        )
        .select(
            "product_id",
            "n_points",
            "fold",
            "point.month",
            f"point.{TARGET}",
            candidates,
        )
    )


def score_models(
    series_df: DataFrame,
    folds: int = 3,
    fold_size: int = 4,
    grid: Sequence[Boosting] = BOOSTING_GRID,
) -> DataFrame:
    """Return each candidate's mean absolute error and next-month forecast for every series.

    A fold that would leave too few training rows is skipped for all candidates. Short series are
    scored only with the formulas that can predict all of their test points. A single-point series
    has no test data, so it gets the baseline with ``n_tested`` 0 and a null error.
    """
    points_df = _build_lag_features(series_df)
    required_points = max(features.LAGS) + features.MIN_TRAINING_ROWS + fold_size
    has_enough_points = col("n_points") >= max(features.MIN_POINTS, required_points)
    boosted_models = [
        ("boosting", f"{cfg.trees} trees, depth {cfg.depth}, rate {cfg.rate}")
        for cfg in grid
    ]
    families, model_names = map(list, zip(*LAG_WEIGHTS, *boosted_models))
    fold = col("fold")
    abs_error = F.abs(col("prediction") - col(TARGET))
    next_forecast = greatest(min_by("prediction", fold), lit(0.0))
    return (
        _predict_rolling_folds(
            points_df.where(has_enough_points), folds, fold_size, grid
        )
        .unionByName(
            _predict_with_formulas(
                points_df.where(~has_enough_points), folds, fold_size
            )
        )
        .groupBy("product_id", "n_points", "candidate")
        .agg(
            bool_and(isnotnull("prediction")).alias("has_its_lags"),
            get(lit(families), "candidate").alias("family"),
            get(lit(model_names), "candidate").alias("model"),
            F.max(fold).alias("n_folds"),
            count(abs_error).alias("n_tested"),
            F.round(avg(abs_error), 6).alias("mae"),
            F.round(avg(when(fold > 1, abs_error)), 6).alias("older_mae"),
            F.round(avg(when(fold == 1, abs_error)), 6).alias("newest_mae"),
            F.max("month").alias("forecast_month"),
            F.round(next_forecast, 3).alias("next_forecast"),
        )
        .where("has_its_lags")
        .drop("has_its_lags")
    )


def select_best_models(scores_df: DataFrame) -> DataFrame:
    """Select each product's best model from :func:`score_models`; ties go to the simpler one.

    ``improvement`` over the baseline is optimistic, since the model is selected and evaluated on
    the same folds. ``holdout_improvement`` avoids this bias by selecting on the older folds and
    evaluating on the latest.
    """
    detail_cols = ["family", "model", "n_points", "n_folds", "n_tested"]
    detail_cols += ["forecast_month", "next_forecast"]
    is_baseline = col("model") == BASELINE
    holdout_mae = F.min(struct("older_mae", "candidate", "newest_mae"))["newest_mae"]
    holdout_ratio = try_divide(holdout_mae, F.min(when(is_baseline, col("newest_mae"))))
    return (
        scores_df.groupBy("product_id")
        .agg(
            F.min(struct("mae", "candidate", *detail_cols)).alias("best"),
            F.min(when(is_baseline, col("mae"))).alias("naive_mae"),
            when(F.max("n_folds") > 1, 1 - holdout_ratio).alias("holdout_improvement"),
        )
        .select(
            "product_id",
            *(f"best.{name}" for name in [*detail_cols, "mae"]),
            "naive_mae",
            (1 - try_divide("best.mae", "naive_mae")).alias("improvement"),
            "holdout_improvement",
        )
    )

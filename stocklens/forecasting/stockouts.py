"""Predict next month's stockout probability per pair with a single pooled logistic regression.

Each month is described by a few bucketized signals, so the number of feature combinations is fixed.
Training aggregates the labels per combination in one pass and fits on those aggregates, so the cost
of the regression does not grow with the data.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
)

from stocklens.functions.series import next_month_value, series_window
from stocklens.operators.records import deduplicate_and_join_dimensions
from stocklens.schemas import PAIR_KEY
from stocklens.sources.workspace import checkpointed

# SQL expression and bucket boundaries for each signal. Quantities are in months of demand.
SIGNALS = {
    "is_out": ("stockout", [0]),
    "cover": ("stock_end / demand", [0, 0.15, 0.3, 0.5, 0.75, 1, 1.5, 2]),
    "opening_cover": ("stock_beginning / demand", [0, 0.5, 1]),
    "receipts": ("orders_received / demand", [0.25, 0.5, 0.75, 1, 1.5]),
    "past_stockouts": ("times_out / (months_seen + 3)", [0.05, 0.1, 0.2]),
    "lead_time": ("lead_time_days", [45]),
    "season": ("month(month)", [3, 6, 9]),
}


def _bucketize_signal(sql_expr: str, boundaries: list[float]) -> Column:
    """Return the bucket index: the number of ``boundaries`` exceeded. Nulls go to bucket 0."""
    return expr(
        " + ".join(f"if({sql_expr} > {boundary}, 1, 0)" for boundary in boundaries)
    )


def _with_features(bucketized_df: DataFrame) -> DataFrame:
    """Add a thermometer-encoded ``features`` vector, so each boundary gets its own coefficient."""
    indicators = [
        f"double({name} > {bucket})"
        for name, (_, boundaries) in SIGNALS.items()
        for bucket in range(len(boundaries))
    ]
    return bucketized_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(indicators)})"))
    )


def examples(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the prior month's signals and the label, if known, per listed pair and ``month``."""
    pair_window = series_window(*PAIR_KEY)
    recent_demand = avg(F.abs("consumption")).over(pair_window.rowsBetween(-2, 0))
    window_cols = {
        "demand": greatest(recent_demand, lit(1.0)),
        "times_out": F.sum("stockout").over(pair_window),
        "months_seen": count("*").over(pair_window),
        "actual": next_month_value(col("stockout"), pair_window),
    }
    valid_df = deduplicate_and_join_dimensions(records, products, districts).where(
        col("stockout").isin(0, 1)
    )
    return valid_df.withColumns(window_cols).select(
        *PAIR_KEY,
        add_months("month", 1).alias("month"),
        "actual",
        col("stockout").alias("previous"),
        *(_bucketize_signal(*signal).alias(name) for name, signal in SIGNALS.items()),
    )


def train(examples_df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit the model on the labeled rows of :func:`examples`."""
    aggregated_df = (
        examples_df.where(isnotnull("actual"))
        .groupBy(*SIGNALS)
        .agg(avg("actual").alias("label"), count("*").alias("cases"))
    )
    # A pseudo-observation with label 0.5 keeps the fit defined when there is no data or no stockout.
    zero_buckets = [lit(0)] * len(SIGNALS)
    prior_df = examples_df.sparkSession.range(0, 1, 1, 1).select(
        *zero_buckets, lit(0.5), lit(1)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="cases",
        predictionCol="probability",
        regParam=1e-3,
        tol=1e-4,
    )
    return estimator.fit(checkpointed(_with_features(aggregated_df.union(prior_df))))


def with_probability(
    examples_df: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Score :func:`examples`, replacing the signal columns with the stockout ``probability``."""
    probability = F.round("probability", 6).alias("probability")
    scored_df = model.transform(_with_features(examples_df))
    return scored_df.select(*PAIR_KEY, "month", "actual", "previous", probability)

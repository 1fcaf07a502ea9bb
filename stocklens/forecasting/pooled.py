"""A pooled demand model shared by all series, both product-district pairs and national totals.

Series differ in scale by orders of magnitude, so the model works on log demand relative to each
series' recent level. It has two components: a seasonal profile per category, and a linear
regression on the last twelve points' residuals from that profile. Both are fitted across all
series, so even a series with a single point gets a forecast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    col,
    expm1,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    month,
    struct,
    when,
    zeroifnull,
)

from stocklens.functions.dates import month_index
from stocklens.operators.joins import lookup
from stocklens.sources.formats import read_parquet, stored

HISTORY_MONTHS = 12
LAG_COLUMNS = [f"recent_{lag}" for lag in range(HISTORY_MONTHS)]
SEASON_KEYS = ["category", "month_num", "horizon"]

# Clip deviations from the level to about a factor of two to limit the impact of data entry errors.
MAX_LOG_DEVIATION = 0.7
# Seasonal profiles backed by less than this total sample weight are shrunk towards flat.
SEASONAL_SHRINKAGE_WEIGHT = 100.0
RIDGE_PENALTY = 1e-4


def _clipped_log_deviation(log_expr: str, limit: float) -> Column:
    clipped_expr = f"greatest(-{limit}D, least({limit}D, {log_expr} - level))"
    return expr(f"if({log_expr} IS NULL, NULL, {clipped_expr})")


def build_examples(
    series_df: DataFrame,
    keys: list[str],
    horizons: Sequence[int] = (1,),
    max_deviation: float = MAX_LOG_DEVIATION,
) -> DataFrame:
    """Build one example per point and horizon, with lag features as of that month and a target.

    ``series_df`` has one ``consumption`` per ``keys`` and calendar month, and a ``category``.
    ``actual`` is the consumption in ``target_month``, or null if it is missing or in the future.
    Lag features and ``outcome`` are log deviations from the level, clipped to ``max_deviation``.
    """
    window = Window.partitionBy(keys).orderBy("index")
    log_demand = when(col("consumption") >= 0, log1p("consumption"))
    lags = {
        name: F.lag("log_demand", lag).over(window)
        for lag, name in enumerate(LAG_COLUMNS)
    }
    targets = {
        f"after_{h}": F.max("consumption").over(window.rangeBetween(h, h))
        for h in horizons
    }
    lag_sum = " + ".join(f"coalesce({name}, 0)" for name in LAG_COLUMNS)
    lag_count = " + ".join(f"int({name} IS NOT NULL)" for name in LAG_COLUMNS)
    horizon_structs = [
        struct(lit(h).alias("horizon"), col(f"after_{h}").alias("actual"))
        for h in horizons
    ]
    return (
        series_df.withColumns({"index": month_index("month"), "log_demand": log_demand})
        .withColumns(lags | targets)
        .withColumn("level", expr(f"({lag_sum}) / greatest({lag_count}, 1)"))
        .select("*", inline(array(horizon_structs)))
        .withColumn("log_actual", when(col("actual") >= 0, log1p("actual")))
        .select(
            *series_df.columns,
            "horizon",
            "actual",
            "level",
            month("month").alias("month_num"),
            add_months("month", "horizon").alias("target_month"),
            _clipped_log_deviation("log_actual", max_deviation).alias("outcome"),
            *(
                _clipped_log_deviation(name, max_deviation).cast("float").alias(name)
                for name in LAG_COLUMNS
            ),
        )
    )


def retarget_to_totals(
    examples_df: DataFrame, total: Column, months: Column
) -> DataFrame:
    """Set each example's target to the ``total`` of the next ``months``; forecasts stay monthly."""
    targets = {
        "horizon": months,
        "actual": total,
        "target_month": add_months("month", months),
    }
    outcome = _clipped_log_deviation("log1p(actual / horizon)", MAX_LOG_DEVIATION)
    return examples_df.withColumns(targets).withColumn("outcome", outcome)


def size_band() -> Column:
    """Bucket examples by level, with each bucket spanning a factor of about three in demand."""
    return floor("level")


def _with_deseasonalized_features(
    examples_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Add ``features``, the vector of each lag's residual from the seasonal profile."""
    residuals = ", ".join(
        f"coalesce({name} - coalesce(usual_{name}, 0), 0)" for name in LAG_COLUMNS
    )
    return lookup(examples_df, profiles_df, SEASON_KEYS).withColumns(
        {
            "features": array_to_vector(expr(f"array({residuals})")),
            "usual_outcome": zeroifnull("usual_outcome"),
        }
    )


@dataclass(frozen=True)
class DemandModel:
    """A DataFrame of seasonal profiles (``shapes``) and a regression on their residuals."""

    shapes: DataFrame
    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame, path: str) -> "DemandModel":
        """Fit on the labelled rows from :func:`build_examples` and save the model to ``path``."""
        # Weight high-volume series more: they have less relative noise and matter more in units.
        weight = col("level") * col("level") + 0.01
        labelled_df = examples_df.where(isnotnull("outcome")).withColumn(
            "weight", weight
        )
        seasonal_means = [
            expr(
                f"sum(weight * {name}) / (sum(if({name} IS NULL, 0, weight)) + {SEASONAL_SHRINKAGE_WEIGHT})"
            ).alias(f"usual_{name}")
            for name in ["outcome", *LAG_COLUMNS]
        ]
        profiles_df = stored(
            labelled_df.groupBy(SEASON_KEYS).agg(*seasonal_means), f"{path}/shapes"
        )

        label = (col("outcome") - col("usual_outcome")).alias("label")
        train_df = _with_deseasonalized_features(labelled_df, profiles_df).select(
            "features", label, "weight"
        )
        # A prior row with zero features and label keeps the fit defined when there is no history.
        zero_vector = array_to_vector(array_repeat(lit(0.0), HISTORY_MONTHS))
        prior_df = examples_df.sparkSession.range(0, 1, 1, 1).select(
            zero_vector, lit(0.0), lit(1.0)
        )
        estimator = GeneralizedLinearRegression(
            weightCol="weight", regParam=RIDGE_PENALTY
        )
        regression = estimator.fit(train_df.union(prior_df))
        regression.write().overwrite().save(f"{path}/regression")
        return cls(profiles_df, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        """Load a model saved by :meth:`train`."""
        profiles_df = read_parquet(spark, f"{path}/shapes")
        return cls(
            profiles_df, GeneralizedLinearRegressionModel.load(f"{path}/regression")
        )

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add a non-negative ``forecast``, in units, to the output of :func:`build_examples`."""
        scored_df = self.regression.transform(
            _with_deseasonalized_features(examples_df, self.shapes)
        )
        units = expm1(col("level") + col("usual_outcome") + col("prediction"))
        forecast = F.round(greatest(units, lit(0.0)), 3)
        return scored_df.select(*examples_df.columns, forecast.alias("forecast"))

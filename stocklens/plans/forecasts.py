"""Jobs that train a pooled model and save it along with its predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, ceil, col, count, isnotnull

from stocklens.forecasting import pooled, stockouts
from stocklens.forecasting.pooled import DemandModel
from stocklens.functions.numeric import clip_lower
from stocklens.operators.demand import monthly_product_totals
from stocklens.operators.months import fetch_last_calendar_month
from stocklens.operators.records import deduplicate_and_join_dimensions
from stocklens.schemas import PAIR_KEY, RECORD_KEY
from stocklens.session import cached, run_together
from stocklens.sources.formats import stored, write_parquet

HOLDOUT_MONTHS = 6


def _pair_training_examples(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    series = deduplicate_and_join_dimensions(records, products, districts).dropna(
        subset="consumption"
    )
    return pooled.build_examples(
        series.select(*RECORD_KEY, "category", "consumption", "stock_end"), PAIR_KEY
    )


def backtest_pooled_model(
    records: DataFrame, products: DataFrame, districts: DataFrame, folder: str
) -> DataFrame:
    """Train one model across all pairs and backtest it one month ahead on the holdout period.

    Predictions use the model reloaded from ``<folder>/model``.
    """
    last_month = fetch_last_calendar_month(records)
    is_holdout = col("target_month") > add_months(last_month, -HOLDOUT_MONTHS)
    with cached(_pair_training_examples(records, products, districts)) as examples:
        DemandModel.train(examples.where(~is_holdout), f"{folder}/model")
        model = DemandModel.load(records.sparkSession, f"{folder}/model")
        predictions = model.predict(
            examples.where(is_holdout & isnotnull("actual"))
        ).select(
            *PAIR_KEY,
            col("target_month").alias("month"),
            "actual",
            col("consumption").alias("naive"),
            col("forecast").alias("prediction"),
        )
        return stored(predictions, f"{folder}/backtest")


def order_from_forecast(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    months_of_cover: int = 2,
) -> DataFrame:
    """Size orders to bring each active pair to ``months_of_cover`` times next month's forecast."""
    is_current = (col("month") == fetch_last_calendar_month(records)) & isnotnull(
        "stock_end"
    )
    shortfall = ceil(col("forecast") * months_of_cover) - col("stock_end")
    with cached(_pair_training_examples(records, products, districts)) as examples:
        model = DemandModel.train(examples, f"{folder}/model")
        orders = model.predict(examples.where(is_current)).select(
            *PAIR_KEY,
            col("consumption").alias("last_consumption"),
            col("stock_end").alias("current_stock"),
            "forecast",
            clip_lower(shortfall, 0).alias("order_units"),
        )
        return stored(orders, f"{folder}/orders")


def forecast_national_demand(
    records: DataFrame,
    products: DataFrame,
    folder: str,
    horizon: int = 3,
    min_months: int = 24,
) -> DataFrame:
    """Forecast ``horizon`` months past the end of the data for active products with enough history."""
    series = (
        monthly_product_totals(records, products)
        .withColumnRenamed("total_consumption", "consumption")
        .join(products.select("product_id", "category"), "product_id")
        .withColumn("n_months", count("*").over(Window.partitionBy("product_id")))
    )
    last_month = fetch_last_calendar_month(records)
    is_active = (col("month") == last_month) & (col("n_months") >= min_months)
    with cached(
        pooled.build_examples(series, ["product_id"], range(1, horizon + 1))
    ) as examples:
        model = DemandModel.train(examples, f"{folder}/model")
        forecasts = model.predict(examples.where(is_active)).select(
            "product_id",
            col("target_month").alias("month"),
            "horizon",
            col("consumption").alias("last_actual"),
            "forecast",
        )
        return stored(forecasts, f"{folder}/demand_forecasts")


def predict_stockouts(
    records: DataFrame, products: DataFrame, districts: DataFrame, folder: str
) -> DataFrame:
    """Train the stockout model and return its backtest on the holdout period.

    The same model scores the month after the data ends, written to ``<folder>/next_month``.
    """
    last_month = fetch_last_calendar_month(records)
    is_holdout = col("month") > add_months(last_month, -HOLDOUT_MONTHS)
    with cached(stockouts.examples(records, products, districts)) as examples:
        model = stockouts.train(examples.where(~is_holdout))
        scored = stockouts.with_probability(examples.where(is_holdout), model)
        next_month_predictions = scored.where(col("month") > last_month).drop("actual")
        backtest, *_ = run_together(
            records.sparkSession,
            lambda: stored(scored.dropna(subset="actual"), f"{folder}/backtest"),
            lambda: write_parquet(next_month_predictions, f"{folder}/next_month"),
            lambda: model.write().overwrite().save(f"{folder}/model"),
        )
    return backtest

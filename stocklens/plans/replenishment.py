"""Replenishment planning jobs: reorder points, order quantities and reconciled forecasts."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    bool_or,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
)

from stocklens.forecasting import pooled, reconciliation, safety_stock
from stocklens.forecasting.pooled import DemandModel
from stocklens.functions.numeric import clip_lower
from stocklens.functions.stock import lead_months
from stocklens.operators import allocation, policies
from stocklens.operators.benefits import UsageProbability
from stocklens.operators.joins import with_products
from stocklens.operators.months import fetch_last_calendar_month
from stocklens.operators.records import deduplicate_and_join_dimensions
from stocklens.plans.forecasts import HOLDOUT_MONTHS
from stocklens.schemas import PAIR_KEY, RECORD_KEY
from stocklens.session import cached, run_together, estimate_num_partitions
from stocklens.sources.formats import stored

log = logging.getLogger(__name__)

# Calibrate on a full year so that the margins account for every season.
CALIBRATION_MONTHS = 12
SIMULATION_MONTHS = 12
SERVICE_LEVELS = (0.8, 0.9, 0.95, 0.99)


def _pair_series(
    records: DataFrame, products: DataFrame, districts: DataFrame, last_month: Column
) -> DataFrame:
    """Return non-null consumption for known pairs. ``is_current`` flags the rows to plan from."""
    is_current = (col("month") == last_month) & isnotnull("stock_end")
    series = deduplicate_and_join_dimensions(records, products, districts).dropna(
        subset="consumption"
    )
    return series.select(
        *(*RECORD_KEY, "category", "consumption", "stock_beginning", "stock_end"),
        lead_months(col("lead_time_days")).alias("lead_months"),
        is_current.alias("is_current"),
    )


@contextmanager
def _lead_time_forecasts(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    n_held_out: int,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Train on the earliest months and yield forecasts for the calibration and holdout periods."""
    last_month = fetch_last_calendar_month(records)
    calibration_end = add_months(last_month, -n_held_out)
    train_end = add_months(calibration_end, -CALIBRATION_MONTHS)
    origin_month = col("month")
    target_month = col("target_month")
    series = _pair_series(records, products, districts, last_month).dropna(
        subset="lead_months"
    )
    with cached(safety_stock.build_lead_time_examples(series)) as examples:
        model = DemandModel.train(
            examples.where(target_month <= train_end), f"{folder}/model"
        )
        predictions = safety_stock.with_error_scale(model.predict(examples))
        calibration = predictions.where(
            (origin_month >= train_end) & (target_month <= calibration_end)
        )
        yield calibration, predictions.where(origin_month >= calibration_end)


def plan_safety_stock(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    service_level: float = 0.95,
) -> tuple[DataFrame, DataFrame]:
    """Write and return ``levels`` for active pairs with a lead time, and the ``coverage`` report.

    History is split chronologically: the earliest months train the model, the next year calibrates
    its margins, and the holdout period measures coverage. The levels use the same model and
    margins, so the coverage report applies to them.
    """
    tables = records, products, districts
    with _lead_time_forecasts(*tables, folder, HOLDOUT_MONTHS) as (
        calibration,
        holdout,
    ):
        margins = stored(
            safety_stock.calibrate(calibration, service_level), f"{folder}/margins"
        )
        reorder_points = safety_stock.with_reorder_points(
            holdout, margins, service_level
        )
        coverage_report = safety_stock.coverage_report(reorder_points)
        current_levels = reorder_points.where("is_current").select(
            *(*PAIR_KEY, "lead_months"),
            col("consumption").alias("last_consumption"),
            col("stock_end").alias("current_stock"),
            *("expected_demand", "safety_stock", "reorder_point"),
            clip_lower(col("reorder_point") - col("stock_end"), 0).alias("order_units"),
        )
        levels, coverage = run_together(
            records.sparkSession,
            lambda: stored(current_levels, f"{folder}/levels"),
            lambda: stored(coverage_report, f"{folder}/coverage"),
        )
    log.info(
        "coverage on held-out months: %s", coverage.where(isnull("lead_months")).first()
    )
    return levels, coverage


def plan_min_shortage_orders(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    budget_fcfa: int | None = None,
) -> DataFrame:
    """Write the ``orders`` that minimize expected weighted shortage within a budget.

    A uniform service level wastes a limited budget. Instead, each unit is valued by its probability
    of being needed within the lead time, so cheap and vital products get a higher ``service_level``.
    The ``outlook`` table holds equally likely demand scenarios for each active pair. Pairs are
    omitted from the orders if their stock covers every scenario or their product has no valid price
    or lead time. The budget defaults to half the cost of covering every scenario.
    """
    with _lead_time_forecasts(records, products, districts, folder, 0) as (
        calibration,
        latest,
    ):
        quantiles = stored(
            safety_stock.score_quantiles(calibration), f"{folder}/score_quantiles"
        )
        outlook = safety_stock.with_demand_quantiles(
            latest.where("is_current"), quantiles
        )
        outlook = outlook.select(*PAIR_KEY, "lead_months", "stock_end", "demands")
        outlook = stored(outlook, f"{folder}/outlook")
    needs = allocation.stochastic_needs(with_products(outlook, products))
    curve = UsageProbability()
    funded_units = col("funded_units")
    baseline_shortage = curve.total(col("needed_units"))
    covered_shortfalls = F.filter(
        "shortfalls", lambda shortfall: shortfall <= funded_units
    )
    orders = allocation.fund_orders(needs, budget_fcfa, curve=curve).select(
        *(
            *PAIR_KEY,
            "weight",
            "needed_units",
            "unit_cost_fcfa",
            "funded_units",
            "cost_fcfa",
        ),
        baseline_shortage.alias("shortage_without_order"),
        (baseline_shortage - curve.total(funded_units)).alias("shortage_with_order"),
        (size(covered_shortfalls) / size("shortfalls")).alias("service_level"),
    )
    return stored(orders, f"{folder}/orders")


def simulate_service_levels(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    service_levels: Sequence[float] = SERVICE_LEVELS,
) -> DataFrame:
    """Simulate order-up-to policies for each pair over the last year and write the outcomes.

    Each service level gets a policy, such as ``service_95``, in addition to the fixed rules. The
    model and margins are fitted on earlier data, and each month's reorder point uses only demand
    known at that time. All levels share one model. Reorder points are written to ``reorder_points``.
    """
    levels_by_policy = {
        f"service_{100 * level:g}".replace(".", "_"): level for level in service_levels
    }
    scoring_cols = [
        *safety_stock.CALIBRATION_GROUPS[0],
        "actual",
        "lead_forecast",
        "scale",
    ]
    record_cols = ["month", "consumption", "stock_beginning"]
    history_cols = [*record_cols, *levels_by_policy]
    tables = (records, products, districts)
    spark = records.sparkSession
    with _lead_time_forecasts(*tables, folder, SIMULATION_MONTHS) as (
        calibration,
        forecasts,
    ):
        scores = stored(calibration.select(scoring_cols), f"{folder}/calibration")
        calibration_jobs = [
            partial(
                stored,
                safety_stock.calibrate(scores, level),
                f"{folder}/margins/{name}",
            )
            for name, level in levels_by_policy.items()
        ]
        # With every level's margins in the same stage, the generated code would be too large to compile.
        forecasts = forecasts.select(
            *PAIR_KEY, "lead_months", *record_cols, *scoring_cols
        )
        forecasts = stored(forecasts, f"{folder}/forecasts")
    for (name, level), margins in zip(
        levels_by_policy.items(), run_together(spark, *calibration_jobs)
    ):
        forecasts = safety_stock.with_reorder_points(forecasts, margins, level)
        forecasts = forecasts.withColumnRenamed("reorder_point", name)
    reorder_points = stored(
        forecasts.select(*PAIR_KEY, "lead_months", *history_cols),
        f"{folder}/reorder_points",
    )
    histories = (
        reorder_points.where(col("consumption") >= 0)
        .repartition(estimate_num_partitions(spark, reorder_points.count()), *PAIR_KEY)
        .groupBy(*PAIR_KEY, "lead_months")
        .agg(sort_array(collect_list(struct(history_cols))).alias("points"))
    )
    all_policies = policies.POLICIES | {
        name: policies.order_up_to(name) for name in levels_by_policy
    }
    return stored(
        policies.simulate_policies(histories, all_policies, warm_up=True),
        f"{folder}/outcomes",
    )


def _base_forecasts(
    series: DataFrame, keys: list[str], last_month: Column, n_earlier: int, folder: str
) -> DataFrame:
    """Forecast one hierarchy level with its own model, holding out the last months for backtesting.

    The forecast origins are the last month and the ``n_earlier`` months before it. Each forecast's
    variance is estimated from the backtests whose actuals were known at its origin.
    """
    is_holdout = col("target_month") > add_months(last_month, -HOLDOUT_MONTHS)
    with cached(pooled.build_examples(series, keys)) as examples:
        model = DemandModel.train(examples.where(~is_holdout), f"{folder}/model")
        predictions = model.predict(examples.where(is_holdout)).drop(
            *pooled.LAG_COLUMNS
        )
        predictions = stored(predictions, f"{folder}/predictions")
    origins = array(
        [add_months(last_month, -offset) for offset in range(n_earlier + 1)]
    )
    forecasts = predictions.where(array_contains(origins, col("month")))
    backtests = (
        predictions.where(col("actual") >= 0)
        .withColumn("month", explode(origins))
        .where(col("target_month") <= col("month"))
    )
    return reconciliation.with_variances(forecasts, backtests, keys, ["month"]).select(
        *keys,
        col("consumption").alias("last_consumption"),
        col("forecast").alias("base_forecast"),
        *("variance", "target_month", "actual"),
    )


def _pair_and_product_forecasts(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    folder: str,
    n_earlier: int,
) -> DataFrame:
    """Return :func:`_base_forecasts` for the active pairs and for their totals per product."""
    last_month = fetch_last_calendar_month(records)
    active_series = (
        _pair_series(records, products, districts, last_month)
        .withColumn(
            "is_reporting", bool_or("is_current").over(Window.partitionBy(PAIR_KEY))
        )
        .where("is_reporting")
        .select(*RECORD_KEY, "category", "consumption")
    )
    forecast = partial(_base_forecasts, last_month=last_month, n_earlier=n_earlier)
    with cached(active_series) as pairs:
        # Materialize the cache first, or both concurrent jobs would repeat the deduplication.
        log.info("forecasting both levels from %d settled records", pairs.count())
        by_product_month = pairs.groupBy("product_id", "month", "category")
        totals = by_product_month.agg(F.sum("consumption").alias("consumption"))
        district_forecasts, national_forecasts = run_together(
            records.sparkSession,
            lambda: forecast(pairs, PAIR_KEY, folder=f"{folder}/districts"),
            lambda: forecast(totals, ["product_id"], folder=f"{folder}/national"),
        )
    return district_forecasts.unionByName(national_forecasts, allowMissingColumns=True)


def reconcile_forecasts(
    records: DataFrame, products: DataFrame, districts: DataFrame, folder: str
) -> DataFrame:
    """Reconcile and write next month's forecasts for the active pairs and their products.

    A product's national series is the sum of those pairs' series. Its ``district_id`` is null.
    """
    base_forecasts = _pair_and_product_forecasts(
        records, products, districts, folder, n_earlier=0
    )
    reconciled = reconciliation.reconcile(base_forecasts.drop("target_month", "actual"))
    return stored(reconciled, f"{folder}/forecasts")


def backtest_reconciliation(
    records: DataFrame, products: DataFrame, districts: DataFrame, folder: str
) -> DataFrame:
    """Write the holdout base forecasts to ``bases`` and evaluate each reconciliation method.

    Uses the same series as :func:`reconcile_forecasts`, so pairs that stopped reporting are excluded.
    """
    base_forecasts = _pair_and_product_forecasts(
        records, products, districts, folder, HOLDOUT_MONTHS
    )
    return reconciliation.evaluate_reconciliation_methods(
        stored(base_forecasts, f"{folder}/bases")
    )

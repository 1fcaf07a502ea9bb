"""Risk and stockout history across all months.

Records are first aggregated to one row per product-district pair and calendar month, so the size
of a window partition is bounded by the number of months regardless of duplicate records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from stocklens.functions.risk import DEFAULT_POLICY, RiskPolicy
from stocklens.functions.series import (
    next_month_value,
    previous_month_value,
    consecutive_run_id,
    series_window,
)
from stocklens.operators.alerts import score_records
from stocklens.operators.months import last_calendar_month
from stocklens.operators.records import with_calendar_month_key
from stocklens.schemas import PAIR_KEY, RECORD_KEY


def risk_score_history(
    records: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the risk score, risk level and recommended order for every record."""
    scored = score_records(records, policy)
    return scored.select(*RECORD_KEY, "risk_score", "risk_level", "recommended_order")


def _max_risk_per_month(records: DataFrame, policy: RiskPolicy) -> DataFrame:
    return (
        score_records(with_calendar_month_key(records), policy)
        .groupBy(RECORD_KEY)
        .agg(
            F.max("risk_score").alias("risk_score"), F.max("stockout").alias("stockout")
        )
    )


def alert_changes(records: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Label each pair's alert months and the month after: new, ongoing, resolved or unreported."""
    window = series_window(*PAIR_KEY)
    score = col("risk_score")
    prev_score = col("previous_score")
    next_score = col("next_score")
    threshold = policy.alert_above
    alerts = (
        _max_risk_per_month(records, policy)
        .select(
            *RECORD_KEY,
            score,
            previous_month_value(score, window).alias("previous_score"),
            next_month_value(score, window).alias("next_score"),
        )
        .where(score > threshold)
        .withColumn("is_past", col("month") < last_calendar_month(records))
    )
    # Each alert emits a row for its own month, plus one for the next month if that has no alert.
    current_row = struct(
        "month",
        score,
        prev_score,
        when(prev_score > threshold, "ongoing").otherwise("new").alias("status"),
    )
    next_row = struct(
        add_months("month", 1).alias("month"),
        next_score.alias("risk_score"),
        score.alias("previous_score"),
        when(next_score.isNull(), "unreported").otherwise("resolved").alias("status"),
    )
    alert_ends = col("is_past") & (next_score.isNull() | (next_score <= threshold))
    changes = when(alert_ends, array(current_row, next_row)).otherwise(
        array(current_row)
    )
    return alerts.select(*PAIR_KEY, inline(changes))


def alert_threshold_backtest(
    records: DataFrame,
    thresholds: Sequence[int] = range(0, 100, 10),
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest how well a score above each threshold predicts a stockout in the following month.

    Cases are aggregated into a histogram of at most 101 scores, which is reused for all thresholds.
    """
    histogram = (
        _max_risk_per_month(records, policy)
        .select(
            "risk_score",
            next_month_value(col("stockout"), series_window(*PAIR_KEY)).alias(
                "outcome"
            ),
        )
        .dropna()
        .groupBy("risk_score")
        .agg(
            count("*").alias("cases"), count_if(col("outcome") == 1).alias("stockouts")
        )
        .agg(collect_list(struct("risk_score", "cases", "stockouts")).alias("bins"))
    )

    def sum_bins(bins, field):
        return aggregate(
            bins, lit(0).cast("long"), lambda acc, entry: acc + entry[field]
        )

    alert_bins = F.filter("bins", lambda entry: entry["risk_score"] > col("threshold"))
    hits = sum_bins(alert_bins, "stockouts")
    stockouts = sum_bins("bins", "stockouts")
    return histogram.withColumn("threshold", explode(lit(list(thresholds)))).select(
        "threshold",
        sum_bins("bins", "cases").alias("n_cases"),
        sum_bins(alert_bins, "cases").alias("n_alerts"),
        hits.alias("n_hits"),
        (stockouts - hits).alias("n_missed"),
        try_divide(hits, sum_bins(alert_bins, "cases")).alias("hit_rate"),
        try_divide(hits, stockouts).alias("recall"),
    )


def stockout_episodes(records: DataFrame) -> DataFrame:
    """Group each pair's consecutive stockout months into episodes with unmet demand and outcome.

    An episode is ``ongoing`` if it reaches the table's last month, ``restocked`` if the following
    month reports stock, and ``unknown`` if the pair has no stock status for that month.
    """
    is_stockout = col("stockout") == 1
    shortfall = col("consumption") - col("stock_beginning") - col("orders_received")
    window = series_window(*PAIR_KEY)
    episodes = (
        with_calendar_month_key(records)
        .groupBy(RECORD_KEY)
        .agg(
            bool_or(is_stockout).alias("is_out"),
            bool_or(col("stockout") == 0).alias("has_stock"),
            greatest(F.max(when(is_stockout, shortfall)), lit(0)).alias("unmet_units"),
        )
        .withColumn("restocked", next_month_value(col("has_stock"), window))
        .where("is_out")
        .withColumn("run", consecutive_run_id(window))
        .groupBy(*PAIR_KEY, "run")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("unmet_units").alias("unmet_units"),
            max_by("restocked", "month").alias("restocked"),
        )
    )
    outcome = (
        when(col("end_month") == last_calendar_month(records), "ongoing")
        .when(col("restocked"), "restocked")
        .otherwise("unknown")
    )
    return episodes.withColumn("outcome", outcome).drop("run", "restocked")

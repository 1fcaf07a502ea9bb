"""Streaming jobs that track the current status of each product-district pair.

A report for any month can affect a pair's status, so these jobs keep the latest reports in Spark's
state store. Each micro-batch emits only the reports it affects and writes only their pairs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    array_max,
    array_min,
    array_size,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from stocklens import schemas
from stocklens.functions.dates import month_index, month_start
from stocklens.functions.risk import DEFAULT_POLICY, RiskPolicy
from stocklens.operators.alerts import score_records
from stocklens.operators.corrections import PRECEDENCE, has_whole_key
from stocklens.operators.joins import with_products
from stocklens.schemas import DATE, INT, LONG, PAIR_KEY, QUANTITY_COLUMNS, TEXT
from stocklens.streaming.batches import BatchOutputSink
from stocklens.streaming.job import StreamJob
from stocklens.streaming.winners import track_latest_report_changes

OPEN_ALERTS_SCHEMA = schemas.schema(
    product_id=TEXT,
    district_id=TEXT,
    month=DATE,
    report_id=LONG,
    criticality=TEXT,
    risk_score=INT,
    risk_level=TEXT,
    recommended_order=LONG,
)
STOCKOUT_STREAKS_SCHEMA = schemas.schema(
    product_id=TEXT, district_id=TEXT, since_month=DATE, last_month=DATE, n_months=INT
)


class OpenAlertsJob(StreamJob):
    """Track pairs whose latest report triggers an alert, until a newer, low-risk report clears it.

    The state holds one report per pair, so it does not grow over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        products: DataFrame,
        policy: RiskPolicy = DEFAULT_POLICY,
    ):
        super().__init__(spark, folder)
        self.products, self.policy = products, policy
        self.table = BatchOutputSink(spark, f"{folder}/open_alerts", OPEN_ALERTS_SCHEMA)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        latest_report = F.max(
            struct("month", *PRECEDENCE, *QUANTITY_COLUMNS, "stockout")
        ).alias("newest")
        return (
            stream_df.where(has_whole_key())
            .groupBy(PAIR_KEY)
            .agg(latest_report)
            .select(*PAIR_KEY, "newest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            batch_id, with_products(score_records(batch_df, self.policy), self.products)
        )

    def result(self) -> DataFrame:
        return self.table.newest(PAIR_KEY).where(
            col("risk_score") > self.policy.alert_above
        )


def _count_consecutive_months(stockout_dates: Column, last_month: Column) -> Column:
    """Count the consecutive calendar months in ``stockout_dates`` ending at ``last_month``."""
    month_offsets = transform(
        stockout_dates, lambda day: month_index(last_month) - month_index(day)
    )
    return array_min(
        array_except(sequence(lit(0), array_size(stockout_dates)), month_offsets)
    )


class OpenStockoutsJob(StreamJob):
    """Track pairs that are out of stock in their latest reported month, and when the streak began.

    A pair's streak is recomputed from its latest stockout flags whenever one changes, so a late
    report or correction can extend, shorten or end it. A length of 0 months marks an ended streak.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchOutputSink(
            spark, f"{folder}/stockout_runs", STOCKOUT_STREAKS_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        stockout_dates = F.filter("after", lambda report: report["stockout"] == 1)[
            "month"
        ]
        streak_length = col("n_months")
        return (
            track_latest_report_changes(stream_df, ["stockout"])
            .withColumn("last_month", month_start(array_max("after.month")))
            .withColumn(
                "n_months", _count_consecutive_months(stockout_dates, col("last_month"))
            )
            .withColumn(
                "since_month",
                when(streak_length > 0, add_months("last_month", 1 - streak_length)),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.newest(PAIR_KEY).where(col("n_months") > 0)

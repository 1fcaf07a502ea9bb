"""Stateful change tracking for jobs that need the values superseded by a correction.

Spark aggregations emit a key's new value but not its previous one. To recover it, one aggregation
keeps the latest report per key, tagged with its batch timestamp, and a second collects the history
of those reports for each product-district pair. Excluding the current batch's entries from that
history gives the state before the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    get,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from stocklens.operators.corrections import PRECEDENCE, has_whole_key
from stocklens.schemas import PAIR_KEY, RECORD_KEY


def _get_latest_per_month(history_col: str, fields: list[str]) -> Column:
    """Select ``fields`` from each month's last entry in an array sorted by month and precedence."""

    def is_last_in_month(report: Column, index: Column) -> Column:
        return ~report["month"].eqNullSafe(get(history_col, index + 1)["month"])

    def select_fields(report: Column) -> Column:
        return struct([report[name].alias(name) for name in fields])

    return transform(F.filter(history_col, is_last_in_month), select_fields)


def track_latest_report_changes(
    reports_df: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Return each changed pair's latest monthly reports ``before`` and ``after`` a micro-batch.

    Each array entry contains ``month`` and ``value_cols``. A pair's state has one entry per month,
    plus one for each batch that superseded that month's report, regardless of how many reports the
    batch contained. Requires the "update" output mode.
    """
    # In a stream this is the batch timestamp. Negate it so a duplicate's first delivery is kept.
    negated_batch_ts = -unix_micros(current_timestamp())
    fields = ["month", *value_cols]
    return (
        reports_df.where(has_whole_key())
        .withColumn("stamp", negated_batch_ts)
        .groupBy(RECORD_KEY)
        .agg(F.max(struct("month", *PRECEDENCE, "stamp", *value_cols)).alias("winner"))
        .groupBy(PAIR_KEY)
        .agg(sort_array(collect_set("winner")).alias("winners"))
        .withColumn("now", negated_batch_ts)
        .withColumn(
            "earlier", F.filter("winners", lambda report: report["stamp"] != col("now"))
        )
        .where(size("earlier") < size("winners"))
        .select(
            *PAIR_KEY,
            _get_latest_per_month("earlier", fields).alias("before"),
            _get_latest_per_month("winners", fields).alias("after"),
        )
    )

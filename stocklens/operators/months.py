"""Filters for the most recent months of a table.

The latest month is the maximum over the whole table, not per product-district pair. It is computed
by a scalar subquery, which Spark runs first and pushes down to the scan as a constant, pruning
older partitions and row groups. This only works with one such subquery per plan: Spark merges
multiple subqueries into one that it cannot push down. Operators that need more than one collect
the month first.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit

from stocklens.functions.dates import month_series, month_start


def fetch_max_month(rows: DataFrame) -> date | None:
    """Return the maximum ``month`` value, or None if there is none. Triggers a Spark job."""
    return rows.agg(F.max("month")).first()[0]


def last_calendar_month(rows: DataFrame, offset: int = 0) -> Column:
    """Return the first day of the table's last calendar month, shifted by ``offset`` months."""
    return rows.agg(add_months(month_start(F.max("month")), offset)).scalar()


def fetch_last_calendar_month(rows: DataFrame) -> Column:
    """Return :func:`last_calendar_month` as a literal, for reuse across expressions or passes."""
    return month_start(lit(fetch_max_month(rows)).cast("date"))


def calendar_months(
    rows: DataFrame, start: date | None = None, end: date | None = None
) -> Column:
    """Return an array of the months from ``start`` to ``end``, defaulting to the table's range."""
    first_month = coalesce(lit(start), F.min("month"))
    last_month = coalesce(lit(end), F.max("month"))
    return rows.agg(month_series(first_month, last_month)).scalar()


def filter_at_month(rows: DataFrame, month: Column | date) -> DataFrame:
    """Return the rows dated exactly ``month``, which may be a scalar expression."""
    return rows.where(col("month") == month)


def filter_latest_month(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the rows for the table's latest month, or for ``as_of`` if given."""
    return filter_at_month(rows, as_of or rows.agg(F.max("month")).scalar())


def filter_previous_month(rows: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return any rows dated exactly one calendar month before :func:`filter_latest_month`."""
    if as_of:
        return filter_at_month(rows, add_months(lit(as_of), -1))
    return filter_at_month(rows, rows.agg(add_months(F.max("month"), -1)).scalar())


def filter_recent_months(rows: DataFrame, n_months: int) -> DataFrame:
    """Return the rows in the table's last ``n_months`` calendar months."""
    return rows.where(col("month") >= last_calendar_month(rows, 1 - n_months))


def by_calendar_month(rows: DataFrame) -> DataFrame:
    """Truncate ``month`` to the first day of the month."""
    return rows.withColumn("month", month_start("month"))

"""Window expressions for time series with at most one row per month."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import add_months, lag, lead, row_number, sqrt, when

from stocklens.functions.dates import month_index


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month, ascending."""
    return Window.partitionBy(*keys).orderBy("month")


def previous_month_value(value: Column, window: WindowSpec) -> Column:
    """Return ``value`` for the previous calendar month, or null if that month is missing."""
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return when(is_consecutive, lag(value).over(window))


def next_month_value(value: Column, window: WindowSpec) -> Column:
    """Return ``value`` for the next calendar month, or null if that month is missing."""
    is_consecutive = lead("month").over(window) == add_months("month", 1)
    return when(is_consecutive, lead(value).over(window))


def consecutive_run_id(window: WindowSpec) -> Column:
    """Return a group ID for each run of consecutive calendar months (gaps and islands)."""
    return month_index("month") - row_number().over(window)


def lag_values(value: Column | str, n_lags: int, window: WindowSpec) -> list[Column]:
    """Return ``value`` lagged by 1 through ``n_lags`` rows, in that order."""
    return [lag(value, offset).over(window) for offset in range(1, n_lags + 1)]


def row_mean(values: list[Column]) -> Column:
    """Return the row-wise mean of the columns, or null if any of them is null."""
    return sum(values[1:], values[0]) / len(values)


def row_sample_std(values: list[Column], mean: Column) -> Column:
    """Return the row-wise sample standard deviation of the columns, given their ``mean``."""
    deviations = [value - mean for value in values]
    squares = [deviation * deviation for deviation in deviations]
    return sqrt(sum(squares[1:], squares[0]) / (len(values) - 1))

"""Per-record stock balance and derived inventory metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

from stocklens.functions.numeric import clip_lower, round_even, integer_divide

DAYS_PER_MONTH = 30


def stock_end(opening_stock: Column, received: Column, consumption: Column) -> Column:
    """Return the closing stock, clipped at zero because unmet demand is lost."""
    return clip_lower(opening_stock + received - consumption, 0)


def stockout_flag(closing_stock: Column) -> Column:
    """Return 1 if the closing stock is zero, even if all demand was met, and 0 otherwise."""
    return (closing_stock == 0).cast("int")


def fill_rate(opening_stock: Column, received: Column, consumption: Column) -> Column:
    """Return the fraction of demand met by supply; 1 unless demand is positive."""
    capped_rate = least(
        lit(1.0), (opening_stock.cast("double") + received) / consumption
    )
    rate_or_null = when(opening_stock.isNotNull() & received.isNotNull(), capped_rate)
    return when(consumption > 0, rate_or_null).otherwise(1.0)


def cover_days(closing_stock: Column, consumption: Column) -> Column:
    """Return the days of stock cover at this month's demand; null unless demand is positive."""
    return when(consumption > 0, closing_stock / (consumption / DAYS_PER_MONTH))


def days_of_stock(closing_stock: Column, consumption: Column) -> Column:
    """Return :func:`cover_days` rounded to one decimal for reporting."""
    return round_even(cover_days(closing_stock, consumption), 1)


def lead_months(lead_time_days: Column) -> Column:
    """Return the lead time in months, rounded up; null unless it is positive."""
    return when(
        lead_time_days > 0, integer_divide(lead_time_days - 1, lit(DAYS_PER_MONTH)) + 1
    )


def consumption_value(consumption: Column, unit_cost: Column) -> Column:
    """Return the cost of the consumed units in FCFA, as a 64-bit integer."""
    return consumption.cast("long") * unit_cost


def record_fill_rate() -> Column:
    """Compute :func:`fill_rate` from the standard record columns."""
    return fill_rate(col("stock_beginning"), col("orders_received"), col("consumption"))

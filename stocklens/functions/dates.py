"""Date arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    transform,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
# Upper bound on the span between any two dates with four-digit years.
MAX_SPAN_MONTHS = 120_000


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + month(day) - 1


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def month_series(start_date: Column, end_date: Column) -> Column:
    """Return an array of month start dates from ``start_date`` to ``end_date``, inclusive."""
    start = month_index(start_date)
    stop = month_index(end_date)
    return when(start <= stop, transform(sequence(start, stop), month_from_index))


def month_bit(day: Column | str) -> Column:
    """Encode the month of the year in a 12-bit mask, so ``bit_or`` aggregates a set of months."""
    return call_function("shiftleft", lit(1), month(day) - 1)


def month_indexes(year: Column, bitmask: Column) -> Column:
    """Return the :func:`month_index` of each month of ``year`` set in ``bitmask``, ascending."""
    all_months = sequence(year * 12, year * 12 + 11)
    return F.filter(all_months, lambda index: bit_get(bitmask, pmod(index, 12)) == 1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )

"""Aggregate expressions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, greatest, lit


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def mape(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute percentage error as a fraction.

    The divisor is at least machine epsilon, so mispredicting a zero gives a large but finite error.
    """
    divisor = greatest(F.abs(actual), lit(sys.float_info.epsilon))
    return avg(F.abs(actual - predicted) / divisor)

"""Marginal benefit curves for the units of an order, before the order's weight is applied.

On every curve the marginal benefit is non-increasing and at most 2. These are the only properties
that :mod:`stocklens.operators.allocation` relies on.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    size,
    try_element_at,
    zeroifnull,
)


class BenefitCurve(ABC):
    """Column expressions for the benefit of an order whose ``needed_units`` is at least 1."""

    @abstractmethod
    def units_adding(self, min_gain: Column) -> Column:
        """Count the needed units whose marginal benefit is at least ``min_gain``."""

    @abstractmethod
    def least_gain(self) -> Column:
        """Return a positive lower bound on the marginal benefit of every needed unit."""

    @abstractmethod
    def total(self, units: Column) -> Column:
        """Return the cumulative benefit of the first ``units`` units."""


class LinearDecline(BenefitCurve):
    """Unit ``j`` of ``n`` adds ``2 - (2j - 1) / n``. Use when only the order size is known."""

    def units_adding(self, min_gain: Column) -> Column:
        units = floor(greatest(1 - min_gain / 2, lit(0.0)) * col("needed_units") + 0.5)
        return least(units, "needed_units")

    def least_gain(self) -> Column:
        return 1 / col("needed_units")

    def total(self, units: Column) -> Column:
        return units * (2 - units / col("needed_units"))


class UsageProbability(BenefitCurve):
    """A unit's benefit is its probability of use, so the total is the expected shortage averted.

    ``shortfalls`` lists equally likely amounts by which demand exceeds stock, in descending order.
    """

    def units_adding(self, min_gain: Column) -> Column:
        n_outcomes = ceil(least(min_gain, lit(2.0)) * size("shortfalls")).cast("int")
        return zeroifnull(try_element_at("shortfalls", greatest(n_outcomes, lit(1))))

    def least_gain(self) -> Column:
        return 1 / size("shortfalls")

    def total(self, units: Column) -> Column:
        def add_covered_shortfall(acc: Column, shortfall: Column) -> Column:
            return acc + least(shortfall, units)

        return aggregate("shortfalls", lit(0.0), add_covered_shortfall) / size(
            "shortfalls"
        )

"""Allocate a limited budget across orders.

Each order has diminishing marginal benefit, so the optimal plan funds exactly the units whose
benefit per FCFA meets some threshold, and only that threshold has to be searched for. The search
takes a few aggregations, without exploding orders into units or collecting them to the driver.
"""

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction
from math import ceil, floor, log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from stocklens.functions.numeric import clip_lower, widen_integer, integer_divide
from stocklens.operators.benefits import BenefitCurve, LinearDecline
from stocklens.operators.joins import broadcast_if_small, lookup, with_districts
from stocklens.operators.ordering import with_running_totals
from stocklens.schemas import ESSENTIAL, PAIR_KEY, VITAL
from stocklens.sources.workspace import checkpointed

CRITICALITY_WEIGHTS = {VITAL: 3, ESSENTIAL: 2}
DEFAULT_WEIGHT = 1
HALF = Fraction(1, 2)

THRESHOLDS_PER_PASS = 48
# Relative tolerance: units whose benefits per FCFA differ by less than this are treated as tied.
PRECISION = 1e-5


def _filter_priced_and_add_weight(
    df: DataFrame, weights: Mapping[str, int]
) -> DataFrame:
    weight = lit(DEFAULT_WEIGHT)
    for criticality, value in weights.items():
        weight = when(col("criticality") == criticality, value).otherwise(weight)
    return df.where(col("unit_cost_fcfa") >= 0).withColumn("weight", weight)


def weighted_needs(
    orders: DataFrame, weights: Mapping[str, int] = CRITICALITY_WEIGHTS
) -> DataFrame:
    """Return orders with a non-null, non-negative unit cost, weighted by criticality."""
    needed = col("order_units").alias("needed_units")
    return _filter_priced_and_add_weight(orders, weights).select(
        *PAIR_KEY, "weight", needed, "unit_cost_fcfa"
    )


def stochastic_needs(
    outlook: DataFrame, weights: Mapping[str, int] = CRITICALITY_WEIGHTS
) -> DataFrame:
    """Build :func:`weighted_needs` for ``UsageProbability`` from pairs with product attributes.

    A pair is included if its ``stock_end`` is below any of its equally likely ``demands``.
    """
    shortfalls = transform(
        "demands", lambda demand: clip_lower(demand - col("stock_end"), 0)
    )
    return (
        _filter_priced_and_add_weight(outlook, weights)
        .withColumn("needed_units", array_max("demands") - col("stock_end"))
        .where(col("needed_units") > 0)
        .withColumn("shortfalls", sort_array(shortfalls, asc=False))
        .select(*PAIR_KEY, "weight", "needed_units", "unit_cost_fcfa", "shortfalls")
    )


def _units_above_threshold(threshold: Column | float, curve: BenefitCurve) -> Column:
    """Count the units of an order whose marginal benefit per FCFA is at least ``threshold``."""
    return curve.units_adding(col("unit_cost_fcfa") / col("weight") * threshold)


def _cost(units: Column) -> Column:
    return widen_integer("unit_cost_fcfa") * units


def _benefit(units: Column, curve: BenefitCurve) -> Column:
    return col("weight") * curve.total(units)


def _total_cost_and_bounds(
    needs: DataFrame, curve: BenefitCurve
) -> tuple[Decimal, float | None, float | None]:
    """Return the total cost, a threshold that every priced unit meets and one that none meets."""
    weight_per_fcfa = try_divide("weight", "unit_cost_fcfa")
    return needs.agg(
        zeroifnull(F.sum(_cost(col("needed_units")))),
        F.min(weight_per_fcfa * curve.least_gain()) / 2,
        F.max(weight_per_fcfa) * 4,
    ).first()


def _resolve_budget(
    total_cost: Decimal, budget_fcfa: int | None, budget_share: Fraction
) -> int:
    budget = (
        floor(int(total_cost) * budget_share) if budget_fcfa is None else budget_fcfa
    )
    if budget < 0:
        raise ValueError("the budget must not be negative")
    return budget


def _search_threshold(
    needs: DataFrame, curve: BenefitCurve, budget: int, low: float, high: float
) -> dict[str, Column]:
    """Search for the funding threshold between ``low``, which exceeds the budget, and ``high``.

    Also returns ``left``, the budget remaining at ``high``. The initial ``high`` must cost nothing.
    """
    remaining = budget
    cost = _cost(_units_above_threshold(col("threshold"), curve))
    while high > low * (1 + PRECISION):
        grid = np.geomspace(low, high, THRESHOLDS_PER_PASS + 2)[1:-1].tolist()
        by_threshold = needs.withColumn("threshold", explode(lit(grid))).groupBy(
            "threshold"
        )
        for threshold, spent in by_threshold.agg(F.sum(cost)).collect():
            if spent > budget:
                low = max(low, threshold)
            elif threshold < high:
                high, remaining = threshold, budget - int(spent)
    return {"low": lit(low), "high": lit(high), "left": lit(Decimal(remaining))}


def _search_thresholds_by_key(
    needs: DataFrame, curve: BenefitCurve, budgets: DataFrame, key: str
) -> DataFrame:
    """Like :func:`_search_threshold`, but search all ``budgets`` at once and return a DataFrame."""
    low, high = (bound or 1.0 for bound in _total_cost_and_bounds(needs, curve)[1:])
    thresholds = budgets.withColumns({"high": lit(high), "left": col("budget_fcfa")})
    remaining = col("budget_fcfa") - F.sum(
        _cost(_units_above_threshold(col("threshold"), curve))
    )
    bound_ratio = high / low
    while bound_ratio >= 1 + PRECISION:
        divisors = np.geomspace(1, bound_ratio, THRESHOLDS_PER_PASS).tolist()
        thresholds = checkpointed(
            lookup(needs, thresholds, key)
            .withColumn("divisor", explode(lit(divisors)))
            .withColumn("threshold", col("high") / col("divisor"))
            .groupBy(key, "budget_fcfa", "threshold")
            .agg(remaining.alias("left"))
            .where(col("left") >= 0)
            .groupBy(key, "budget_fcfa")
            .agg(F.min("threshold").alias("high"), F.min("left").alias("left"))
        )
        thresholds = broadcast_if_small(thresholds)
        bound_ratio = divisors[1]
    return thresholds.withColumn("low", col("high") / (1 + PRECISION))


def _allocate_units(
    needs: DataFrame, curve: BenefitCurve, key: str | None = None
) -> DataFrame:
    """Fund the units above ``high``, then those above ``low`` in pair order while budget remains.

    If ``key`` is given, each key value draws on its own remaining budget (``left``).
    """
    min_units, max_units = (
        _units_above_threshold(col(name), curve) for name in ("high", "low")
    )
    planned = needs.withColumns({"funded_units": min_units, "at_most": max_units})
    n_marginal = col("at_most") - col("funded_units")
    marginal = planned.where(n_marginal > 0).withColumn("asked", _cost(n_marginal))
    marginal = with_running_totals(
        marginal, [col(name) for name in (key, *PAIR_KEY) if name], "asked"
    )
    prior_cost = col("running_asked") - col("asked")
    if key:
        marginal = lookup(
            marginal,
            marginal.groupBy(key).agg(F.min(prior_cost).alias("of_others")),
            key,
        )
        prior_cost -= col("of_others")
    allocated = greatest(least(col("left") - prior_cost, "asked"), lit(0))
    funded = col("funded_units") + integer_divide(
        allocated, widen_integer("unit_cost_fcfa")
    )
    marginal = marginal.withColumn("funded_units", funded).select(planned.columns)
    return (
        planned.where(n_marginal == 0)
        .union(marginal)
        .drop("at_most", "low", "high", "left")
    )


def _with_cost_and_benefit(plan: DataFrame, curve: BenefitCurve) -> DataFrame:
    funded = col("funded_units")
    cost = funded * col("unit_cost_fcfa")
    return plan.withColumns({"cost_fcfa": cost, "benefit": _benefit(funded, curve)})


def fund_orders(
    needs: DataFrame,
    budget_fcfa: int | None = None,
    budget_share: Fraction = HALF,
    curve: BenefitCurve = LinearDecline(),
) -> DataFrame:
    """Add ``funded_units``, ``cost_fcfa`` and ``benefit`` to the output of :func:`weighted_needs`.

    An order's benefit is its weight times the ``curve``'s total, by default ``weight * funded *
    (2 - funded / needed)``. The plan never exceeds the budget, which defaults to ``budget_share``
    of the total order cost, rounded down. Its optimality gap is less than the benefit of one unit,
    plus ``PRECISION``. Zero-cost orders are funded in full, and the plan does not depend on how the
    rows are partitioned.
    """
    needs = checkpointed(needs)
    total_cost, lower_bound, upper_bound = _total_cost_and_bounds(needs, curve)
    budget = _resolve_budget(total_cost, budget_fcfa, budget_share)
    if budget >= total_cost:
        return _with_cost_and_benefit(
            needs.withColumn("funded_units", col("needed_units")), curve
        )
    thresholds = _search_threshold(needs, curve, budget, lower_bound, upper_bound)
    return _with_cost_and_benefit(
        _allocate_units(needs.withColumns(thresholds), curve), curve
    )


def fund_orders_by(
    needs: DataFrame,
    budgets: DataFrame,
    key: str,
    curve: BenefitCurve = LinearDecline(),
) -> DataFrame:
    """Like :func:`fund_orders`, with a separate ``budget_fcfa`` per ``key`` value, including null.

    Budgets with the same key are summed. A missing, null or negative budget counts as 0. All are
    searched at once and none is collected to the driver, so this scales to one budget per product.
    """
    needs = checkpointed(needs)
    total_budget = greatest(F.sum(widen_integer("budget_fcfa")), lit(0)).alias(
        "budget_fcfa"
    )
    key_budgets = lookup(
        needs.select(key).distinct(), budgets.select(key, "budget_fcfa"), key
    )
    thresholds = _search_thresholds_by_key(
        needs, curve, key_budgets.groupBy(key).agg(total_budget), key
    )
    return _with_cost_and_benefit(
        _allocate_units(lookup(needs, thresholds, key), curve, key), curve
    )


def budgets_by_population(
    needs: DataFrame,
    districts: DataFrame,
    budget_fcfa: int | None = None,
    budget_share: Fraction = HALF,
) -> DataFrame:
    """Allocate ``budget_fcfa`` equally per capita across ``districts`` with needs, rounded down.

    Each district is capped at the cost of its orders, and the surplus is redistributed. If the
    districts with the lowest per-capita cost are fully funded, the rate for the rest has a closed
    form, and the correct rate is the maximum along that ordering. The mean population is imputed
    where ``pop`` is null or not positive. The national budget is set as in :func:`fund_orders`.
    """
    total_cost = F.sum(_cost(col("needed_units"))).alias("asked")
    requests = checkpointed(needs.groupBy("district_id").agg(total_cost))
    budget = _resolve_budget(
        requests.agg(F.sum("asked")).first()[0] or 0, budget_fcfa, budget_share
    )
    valid_pop = when(col("pop") > 0, col("pop"))
    mean_pop = districts.agg(F.ceil(avg(valid_pop))).first()[0] or 1
    populations = districts.select(
        "district_id", coalesce(valid_pop, lit(mean_pop)).alias("pop")
    )
    requests = with_districts(
        requests, populations.withColumn("pop", widen_integer("pop")), "inner"
    )

    cost_per_capita = col("asked").cast("double") / col("pop")
    requests = with_running_totals(
        requests, [cost_per_capita, col("district_id")], "asked", "pop"
    )
    remaining_budget = lit(Decimal(budget)) - col("running_asked") + col("asked")
    remaining_pop = col("overall_pop") - col("running_pop") + col("pop")
    rate = max_by(
        array(remaining_budget, remaining_pop),
        remaining_budget.cast("double") / remaining_pop,
    )
    pool_budget, pool_pop = map(lit, requests.agg(rate).first()[0] or (0, 1))
    # Decimal arithmetic keeps a share exact beyond 64 bits, the limit of integer division.
    numerator = pool_budget * col("pop")
    share = ((numerator - numerator % pool_pop) / pool_pop).cast("decimal(38, 0)")
    return requests.select("district_id", least("asked", share).alias("budget_fcfa"))


def budget_frontier(
    needs: DataFrame, steps_per_doubling: int = 2, curve: BenefitCurve = LinearDecline()
) -> DataFrame:
    """Compute the maximum benefit for budgets ranging from zero to the total order cost.

    Each row is the plan for one threshold, and no plan of equal or lower cost does better (Everett,
    "Generalized Lagrange Multiplier Method", 1963). One extra FCFA would add at most
    ``marginal_benefit``. One aggregation yields all rows; with no orders the result is empty.
    """
    needs = checkpointed(needs)
    _, *bounds = _total_cost_and_bounds(needs, curve)
    low, high = (log2(bound or 1) * steps_per_doubling for bound in bounds)
    thresholds = [
        2 ** (step / steps_per_doubling) for step in range(floor(low), ceil(high) + 1)
    ]
    units = col("units")
    needed = col("needed_units")
    benefit = F.sum(_benefit(units, curve))
    full_benefit = F.sum(_benefit(needed, curve))
    plans = (
        needs.withColumn("threshold", explode(lit(thresholds)))
        .withColumn("units", _units_above_threshold(col("threshold"), curve))
        .groupBy(col("threshold").alias("marginal_benefit"))
        .agg(
            F.sum(_cost(units)).alias("budget_fcfa"),
            try_divide(F.sum(_cost(units)), F.sum(_cost(needed)).cast("double")).alias(
                "budget_share"
            ),
            benefit.alias("benefit"),
            try_divide(benefit, full_benefit).alias("benefit_share"),
            F.sum(units).alias("funded_units"),
            count_if(units == needed).alias("n_full_orders"),
            count_if(units == 0).alias("n_unfunded_orders"),
        )
    )
    min_threshold_plan = min_by(struct("*"), "marginal_benefit").alias("plan")
    return (
        plans.groupBy("budget_fcfa")
        .agg(min_threshold_plan)
        .select("plan.*")
        .orderBy("budget_fcfa")
    )

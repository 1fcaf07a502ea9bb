"""Backtests of reorder policies against the historical demand of each product-district pair."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from stocklens.functions.dates import month_index
from stocklens.functions.stock import lead_months
from stocklens.operators.demand import demand_histories
from stocklens.operators.joins import inner_join_dimensions
from stocklens.schemas import PAIR_KEY

# Computes the order quantity from the month's data point, the closing stock, the units on order
# and the lead time in months.
Policy = Callable[[Column, Column, Column, Column], Column]

OUTCOME_COLUMNS = (
    "n_months",
    "demand_units",
    "stockout_months",
    "unmet_units",
    "ordered_units",
    "stock_months",
)


def order_when_out(
    point: Column, stock: Column, pending: Column, lead: Column
) -> Column:
    """Order two months of demand on a stockout. This is the policy the alerts use."""
    return when(stock == 0, 2 * point["consumption"]).otherwise(0)


def top_up(point: Column, stock: Column, pending: Column, lead: Column) -> Column:
    """Order enough each month for stock and open orders to cover the lead time plus one month."""
    return greatest((lead + 1) * point["consumption"] - stock - pending, lit(0))


def order_up_to(level_field: str) -> Policy:
    """Build a policy that raises stock plus open orders to each monthly point's ``level_field``."""
    return lambda point, stock, pending, _: greatest(
        point[level_field] - stock - pending, lit(0)
    )


POLICIES = {"alert": order_when_out, "top_up": top_up}


def _points_with_lead_time(warm_up: bool) -> Column:
    """Annotate a pair's ``points`` with lead time fields, computed once for all policies.

    ``n_arrived`` is the number of earlier months whose orders have arrived. ``counts`` is 1 if the
    month is included in the totals and 0 otherwise.
    """
    lead = col("lead_months")
    indexes = col("indexes")

    def annotate_point(point: Column, position: Column) -> Column:
        current_month = indexes[position]
        # With one point per month, an open order was placed at most ``lead`` points ago.
        n_recent = least(position, greatest(lead, lit(0))).cast("int")
        recent_months = F.slice(indexes, position - n_recent + 1, n_recent)
        n_open = size(
            F.filter(recent_months, lambda index: index + lead > current_month)
        )
        return struct(
            point.alias("point"),
            (position - n_open).alias("n_arrived"),
            (current_month >= indexes[0] + lead * int(warm_up))
            .cast("long")
            .alias("counts"),
        )

    return transform("points", annotate_point)


def _simulate_policy(policy: Policy) -> Column:
    """Simulate monthly receipts and orders over ``timed`` and accumulate the ``OUTCOME_COLUMNS``.

    The state keeps an array of cumulative units ``ordered``, so the total received is one lookup.
    """

    def simulate_month(state: Column, month: Column) -> Column:
        demand = month["point"]["consumption"]
        arrived = state["ordered"][month["n_arrived"]]
        ordered = element_at(state["ordered"], -1)

        def build_next_state(net_stock: Column) -> Column:
            stock = greatest(net_stock, lit(0))
            order_qty = policy(
                month["point"], stock, ordered - arrived, col("lead_months")
            )
            order_qty = order_qty.cast("long")
            metrics = (
                1,
                demand,
                (stock == 0).cast("long"),
                stock - net_stock,
                order_qty,
                stock,
            )
            deltas = [metric * month["counts"] for metric in metrics]
            return struct(
                stock.alias("stock"),
                arrived.alias("arrived"),
                array_append(state["ordered"], ordered + order_qty).alias("ordered"),
                *(
                    (state[name] + delta).alias(name)
                    for name, delta in zip(OUTCOME_COLUMNS, deltas)
                ),
            )

        # Wrap the balance in a single-element array so it is evaluated once, not on every use.
        balance = state["stock"] + (arrived - state["arrived"]) - demand
        return transform(array(balance), build_next_state)[0]

    zero = lit(0).cast("long")
    initial_state = struct(
        greatest(col("timed")[0]["point"]["stock_beginning"], lit(0)).alias("stock"),
        zero.alias("arrived"),
        array(zero).alias("ordered"),
        *(zero.alias(name) for name in OUTCOME_COLUMNS),
    )
    return aggregate("timed", initial_state, simulate_month)


def simulate_policies(
    histories: DataFrame, policies: Mapping[str, Policy], warm_up: bool = False
) -> DataFrame:
    """Compute the ``OUTCOME_COLUMNS`` and ``avg_stock`` per pair and policy.

    ``histories`` must have ``points`` and ``lead_months``. With ``warm_up``, the months before the
    first order can arrive are simulated but not counted, since no policy can affect them.
    """
    outcomes = [
        struct(lit(name).alias("policy"), _simulate_policy(policy).alias("outcome"))
        for name, policy in policies.items()
    ]
    return (
        histories.withColumn("indexes", transform("points.month", month_index))
        .withColumn("timed", _points_with_lead_time(warm_up))
        .select(*PAIR_KEY, inline(array(outcomes)))
        .select(*PAIR_KEY, "policy", *(f"outcome.{name}" for name in OUTCOME_COLUMNS))
        .withColumn("avg_stock", try_divide("stock_months", "n_months"))
    )


def service_inventory_tradeoff(outcomes: DataFrame, products: DataFrame) -> DataFrame:
    """Summarise service level and inventory value per criticality and policy.

    ``outcomes`` comes from :func:`simulate_policies`. Products without a price count towards stock
    units but not stock value.
    """
    stock_value = col("avg_stock") * col("unit_cost_fcfa")
    return (
        inner_join_dimensions(outcomes.where(col("n_months") > 0), products)
        .groupBy("criticality", "policy")
        .agg(
            count("*").alias("n_pairs"),
            (1 - F.sum("stockout_months") / F.sum("n_months")).alias("in_stock_rate"),
            (1 - try_divide(F.sum("unmet_units"), F.sum("demand_units"))).alias(
                "served_share"
            ),
            F.sum("unmet_units").alias("unmet_units"),
            F.sum("avg_stock").alias("avg_stock"),
            F.sum(stock_value).alias("avg_stock_fcfa"),
        )
    )


def reorder_policy_backtest(
    records: DataFrame, products: DataFrame, policies: Mapping[str, Policy] = POLICIES
) -> DataFrame:
    """Return the shortages, orders and mean closing stock of each pair under each policy.

    Known products with a lead time are simulated over their reported months, starting from the
    first opening stock and ignoring actual deliveries. Unmet demand is lost, not backordered. An
    order arrives in the first reported month after its lead time, and counts as ordered even if
    the history ends before then.
    """
    lead_times = products.select(
        "product_id", lead_months(col("lead_time_days")).alias("lead_months")
    )
    histories = inner_join_dimensions(
        demand_histories(records, "stock_beginning"), lead_times.dropna()
    )
    return simulate_policies(histories, policies).drop("demand_units", "stock_months")

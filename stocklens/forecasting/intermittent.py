"""Intermittent demand forecasts for slow-moving products with many zero-demand months.

Demand size and frequency are smoothed separately. Croston's method (1972) estimates the interval
between demands, so it does not update during zero-demand months. The Teunter-Syntetos-Babai (TSB)
method (2011) updates the demand probability every month, so its forecast decays when a product
becomes obsolete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    arrow_udf,
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    signum,
    struct,
    try_divide,
    when,
    zip_with,
)

from stocklens.functions.stock import lead_months
from stocklens.operators.demand import demand_histories
from stocklens.operators.joins import with_products
from stocklens.schemas import PAIR_KEY
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Demand sizes are rounded up to a grid of at most this many steps, scaled to the pair's largest
# size, so low-volume pairs stay exact.
SIZE_GRID_STEPS = 256
PROBABILITY_TOLERANCE = 1e-9

STATE_FIELDS = (
    "position",
    "last_demand",
    "size",
    "interval",
    "chance",
    "croston_miss",
    "tsb_miss",
)


def _forecasts_from_state(state: Column) -> dict[str, Column]:
    return {
        "croston": try_divide(state["size"], state["interval"]),
        "tsb": state["size"] * state["chance"],
    }


def _compute_smoothing_state(demand: Column, n_train: Column, alpha: float) -> Column:
    """Reduce a series to a ``STATE_FIELDS`` struct, summing absolute errors after ``n_train``."""

    def update_state(state: Column, value: Column) -> Column:
        position = state["position"] + 1
        seen_demand = state["last_demand"] > 0

        def smooth(name: str, obs: Column, initial: Column) -> Column:
            return when(
                seen_demand, state[name] + alpha * (obs - state[name])
            ).otherwise(initial)

        interval = position - state["last_demand"]
        occurred = signum(value)
        updates = {
            "last_demand": position,
            "size": smooth("size", value, value),
            "interval": smooth("interval", interval, interval),
        }
        new_state = {
            k: when(value > 0, v).otherwise(state[k]) for k, v in updates.items()
        }
        new_state |= {
            "position": position,
            "chance": smooth("chance", occurred, occurred / position),
        }
        for method, forecast in _forecasts_from_state(state).items():
            abs_error = when(position > n_train, F.abs(value - forecast)).otherwise(0.0)
            new_state[f"{method}_miss"] = state[f"{method}_miss"] + abs_error
        return struct(*(new_state[name].alias(name) for name in STATE_FIELDS))

    return aggregate(
        demand, struct(*(lit(0.0).alias(name) for name in STATE_FIELDS)), update_state
    )


def slow_mover_forecast(
    records_df: DataFrame,
    alpha: float = 0.1,
    min_points: int = 12,
    min_zero_share: float = 0.25,
    n_test: int = 6,
) -> DataFrame:
    """Return Croston and TSB forecasts, and their MASE, for each pair with intermittent demand.

    Percentage errors are undefined at zero demand, so the mean absolute scaled error (MASE) is
    used: the one-step MAE on the last ``n_test`` points divided by the naive forecast's MAE on the
    preceding training points. Values below 1 beat repeating last month. MASE is null if the
    training points are constant, and pairs with no demand in those points are excluded.
    """
    demand = col("points.consumption")
    n_points = col("n_points")
    n_train = (n_points - n_test).cast("int")
    state = col("state")
    n_zeros = n_points - F.size(array_remove(demand, 0))
    previous, current = (F.slice(demand, start, n_train - 1) for start in (1, 2))
    naive_errors = zip_with(previous, current, lambda prev, curr: F.abs(curr - prev))
    naive_mae = aggregate(naive_errors, lit(0.0), lambda acc, x: acc + x) / (
        n_train - 1
    )
    return (
        demand_histories(records_df)
        .where(
            (n_points >= max(min_points, n_test + 2))
            & (n_zeros >= n_points * min_zero_share)
        )
        .where(array_max(F.slice(demand, 1, greatest(n_train, lit(0)))) > 0)
        .withColumns(
            {
                "state": _compute_smoothing_state(demand, n_train, alpha),
                "mean_change": naive_mae,
            }
        )
        .select(
            "product_id",
            "district_id",
            "n_points",
            n_zeros.alias("n_zeros"),
            *(
                forecast.alias(method)
                for method, forecast in _forecasts_from_state(state).items()
            ),
            *(
                try_divide(state[f"{name}_miss"] / n_test, "mean_change").alias(
                    f"mase_{name}"
                )
                for name in _forecasts_from_state(state)
            ),
        )
    )


def lead_time_demand_quantile(
    sizes: list[int], demand_prob: float, n_months: int, service_level: float
) -> int:
    """Return the ``service_level`` quantile of total demand over ``n_months``, in units.

    Each month has demand with probability ``demand_prob``, with its size drawn from ``sizes``. The
    total's distribution is computed by FFT convolution of the monthly distribution rather than by
    simulation, so the result is deterministic.
    """
    if not sizes:
        return 0
    step = -(-max(sizes) // SIZE_GRID_STEPS)
    monthly_pmf = np.bincount([-(-size // step) for size in sizes]) * (
        demand_prob / len(sizes)
    )
    monthly_pmf[0] = 1 - demand_prob
    fft_size = 1 << ((len(monthly_pmf) - 1) * n_months).bit_length()
    total_pmf = np.fft.irfft(np.fft.rfft(monthly_pmf, fft_size) ** n_months, fft_size)
    return step * int(
        np.argmax(total_pmf.cumsum() >= service_level - PROBABILITY_TOLERANCE)
    )


def slow_mover_reorder_points(
    records_df: DataFrame,
    products_df: DataFrame,
    service_level: float = 0.95,
    alpha: float = 0.1,
    min_points: int = 12,
    min_zero_share: float = 0.25,
    n_test: int = 6,
) -> DataFrame:
    """Compute ``reorder_point`` for each intermittent pair with more history than its lead time.

    A mean plus a margin is a poor fit for demand that is mostly 0 and occasionally large, so this
    uses :func:`lead_time_demand_quantile` with the pair's historical demand sizes and smoothed
    demand probability (``chance``). It is also backtested on the last ``n_test`` lead-time windows,
    using only the points known at each origin; ``n_covered`` of those ``n_cases`` had enough stock.
    Gaps in a series are not filled.
    """
    if not 0 < service_level < 1:
        raise ValueError("the service level must lie between 0 and 1")

    def compute_quantiles(
        sizes: pa.Array, probs: pa.Array, horizons: pa.Array
    ) -> pa.Array:
        rows = zip(sizes.to_pylist(), probs.to_pylist(), horizons.to_pylist())
        return pa.array(
            [lead_time_demand_quantile(*row, service_level) for row in rows], pa.int64()
        )

    demand = col("points.consumption")
    n_points = col("n_points")
    horizon = col("lead_months")
    n_known = col("n_known")
    n_zeros = n_points - F.size(array_remove(demand, 0))
    origins = array(
        n_points, *(n_points - horizon - offset for offset in range(n_test))
    )
    history = F.slice(demand, 1, n_known)
    is_backtest = n_known < n_points
    reorder_point = arrow_udf(compute_quantiles, "long")(
        array_remove(history, 0), "chance", horizon
    )
    actual = aggregate(
        F.slice(demand, n_known + 1, horizon), lit(0.0), lambda acc, x: acc + x
    )
    lead_times_df = products_df.select(
        "product_id", lead_months(col("lead_time_days")).alias("lead_months")
    )
    return (
        with_products(demand_histories(records_df), lead_times_df, "inner")
        .where((n_points >= min_points) & (n_zeros >= n_points * min_zero_share))
        .where(horizon < n_points)
        .withColumn("n_known", explode(origins))
        .where(n_known > 0)
        .withColumn(
            "chance", _compute_smoothing_state(history, n_known, alpha)["chance"]
        )
        .withColumns({"point": reorder_point, "actual": actual})
        .groupBy(*PAIR_KEY, "lead_months", "n_points")
        .agg(
            max_by("chance", n_known).alias("chance"),
            max_by("point", n_known).alias("reorder_point"),
            count_if(is_backtest).alias("n_cases"),
            count_if(is_backtest & (col("actual") <= col("point"))).alias("n_covered"),
        )
    )

"""Detect level shifts in demand by splitting each pair's history into constant-mean segments.

Change point detection is exact: dynamic programming minimises the within-segment sum of squared
errors plus a penalty per change point. Series of equal length are vectorized as one array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    explode,
    get,
    lit,
    sequence,
    size,
)

from stocklens.operators.demand import demand_histories
from stocklens.schemas import PAIR_KEY
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

TIE_TOLERANCE = 1e-9
MAX_CELLS_PER_BATCH = 500_000


def _compute_segment_costs(series: np.ndarray, min_length: int) -> np.ndarray:
    """Return each series' sum of squared errors per segment ``[i, j)``; infinite if too short."""
    positions = np.arange(series.shape[1] + 1)
    lengths = positions - positions[:, None]
    sums, squares = (
        np.pad(x.cumsum(axis=1), [(0, 0), (1, 0)]) for x in (series, series**2)
    )
    sums, squares = (x[:, None, :] - x[:, :, None] for x in (sums, squares))
    costs = np.maximum(squares - sums**2 / np.maximum(lengths, 1), 0)
    return np.where(lengths >= min_length, costs, np.inf)


def find_change_points(
    series: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return a boolean mask of segment boundaries per series, over positions 0 to its length.

    Cost ties are broken by the fewest change points, then the earliest.
    """
    n_series, n = series.shape
    series = (series - series[:, :1]).astype(np.float64)
    costs = _compute_segment_costs(series, min_length)
    split_penalty = penalty * np.log(n) * series.var(axis=1, ddof=1)
    # suffix_costs[k][:, i] is the minimum cost of the points from i onward with k splits.
    suffix_costs = [costs[:, :, n]]
    for _ in range(n // min_length - 1):
        suffix_costs.append((costs + suffix_costs[-1][:, None, :]).min(axis=2))
    total_costs = np.array(
        [cost[:, 0] + k * split_penalty for k, cost in enumerate(suffix_costs)]
    )
    budget = total_costs.min(axis=0) * (1 + TIE_TOLERANCE)
    n_splits = (total_costs <= budget).argmax(axis=0)
    budget -= n_splits * split_penalty

    is_boundary = np.zeros((n_series, n + 1), bool)
    start = np.zeros(n_series, np.int64)
    is_boundary[:, [0, n]] = True
    for remaining in range(n_splits.max(), 0, -1):
        rows = np.flatnonzero(n_splits >= remaining)
        split_costs = costs[rows, start[rows]] + suffix_costs[remaining - 1][rows]
        split = (
            split_costs <= np.maximum(budget[rows], split_costs.min(axis=1))[:, None]
        ).argmax(axis=1)
        budget[rows] -= costs[rows, start[rows], split]
        is_boundary[rows, split], start[rows] = True, split
    return is_boundary


def _segment_boundaries(demand: Column, min_length: int, penalty: float) -> Column:
    def find_boundaries(histories: pa.Array) -> pa.Array:
        lengths = histories.value_lengths().to_numpy()
        boundaries = [None] * len(histories)
        for n in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == n)
            batch_size = max(MAX_CELLS_PER_BATCH // n**2, 1)
            for rows in np.split(indices, range(batch_size, len(indices), batch_size)):
                series = histories.take(rows).flatten().to_numpy().reshape(-1, n)
                for row, is_boundary in zip(
                    rows, find_change_points(series, min_length, penalty)
                ):
                    boundaries[row] = np.flatnonzero(is_boundary).tolist()
        return pa.array(boundaries, pa.list_(pa.int32()))

    return arrow_udf(find_boundaries, "array<int>")(demand)


def detect_level_shifts(
    records_df: DataFrame, min_length: int = 6, penalty: float = 3.0
) -> DataFrame:
    """Return one row per segment for each pair with enough points for two segments.

    A segment has at least ``min_length`` points. In a series of ``n`` points, a change point must
    reduce the cost by ``penalty * ln(n)`` times the series' variance, which makes detection
    scale-invariant and robust to a single spike. ``shift`` is the change in mean from the previous
    segment, and null for the first.
    """

    def get_segment(index: Column) -> Column:
        start = get("bounds", index)
        stop = get("bounds", index + 1)
        return F.slice("points", start + 1, stop - start)

    def mean(points: Column) -> Column:
        total = aggregate(points.consumption, lit(0.0), lambda acc, x: acc + x)
        return total / array_size(points)

    segment = col("own")
    segment_index = col("number")
    return (
        demand_histories(records_df)
        .where(col("n_points") >= 2 * min_length)
        .withColumn(
            "bounds",
            _segment_boundaries(col("points.consumption"), min_length, penalty),
        )
        .withColumn("number", explode(sequence(lit(0), size("bounds") - 2)))
        .withColumn("own", get_segment(segment_index))
        .select(
            *PAIR_KEY,
            array_min(segment.month).alias("start_month"),
            array_max(segment.month).alias("end_month"),
            size(segment).cast("long").alias("n_points"),
            mean(segment).alias("mean_consumption"),
            (mean(segment) - mean(get_segment(segment_index - 1))).alias("shift"),
        )
    )

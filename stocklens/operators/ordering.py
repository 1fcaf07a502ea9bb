"""Global ordering operations that avoid moving the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    least,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from stocklens.operators.joins import lookup
from stocklens.schemas import PAIR_KEY
from stocklens.session import get_cpu_parallelism
from stocklens.sources.workspace import checkpointed


def top_n_ranked(df: DataFrame, order_by: list[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a leading 1-based ``rank_no`` column.

    Each task keeps only its local top ``n``, and the window ranks only the final ``n`` rows.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def with_running_totals(
    df: DataFrame, order_by: list[Column], *sum_cols: str
) -> DataFrame:
    """Add ``running_<col>`` and ``overall_<col>`` totals. ``order_by`` must have no ties.

    Rows are range-partitioned by ``order_by``. Each partition computes a local cumulative sum and
    adds the totals of the preceding partitions, taken from a table with one row per partition.
    Range boundaries are sampled, so the partitioned data is checkpointed: its two consumers could
    otherwise see different boundaries.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpointed(partitioned)

    prior_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    full_window = prior_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_range",
            *(
                zeroifnull(F.sum(name).over(prior_window)).alias(f"running_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"overall_{name}")
                for name in sum_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, "_range").withColumns(running_totals).drop("_range")
    )


def salted_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a DataFrame that may have many duplicate rows, breaking ties on the remaining columns.

    A plain sort sends all duplicates of a row to one task. Salting with the source partition id
    lets the sort split them across tasks and stays deterministic when a task is retried.
    """
    return df.orderBy(*order_by, *df.columns, spark_partition_id())


def repartition_by_date_range(
    records: DataFrame, date_col: str, count_source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``records`` into evenly sized ranges of ``date_col``.

    Partitions are allocated in proportion to each date's row count. Counting reads one column,
    whereas sampled range partitioning would read them all. The counts are broadcast, as there is
    only one per date. Within a date, records are distributed by product-district pair, and
    duplicates by source partition. Pass ``count_source`` to count a table with the same dates that
    is cheaper to read.
    """
    count_source = records if count_source is None else count_source
    n_partitions = get_cpu_parallelism(records.sparkSession)
    prior_window = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    full_window = prior_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_per_partition = F.sum("count").over(full_window) / n_partitions
    start = (zeroifnull(F.sum("count").over(prior_window)) / rows_per_partition).alias(
        "_start"
    )
    width = (col("count") / rows_per_partition).alias("_width")
    allocations = count_source.groupBy(date_col).count().select(date_col, start, width)

    hash_fraction = F.hash(*PAIR_KEY, spark_partition_id()) / 2.0**32 + 0.5
    partition_id = least(
        (col("_start") + hash_fraction * col("_width")).cast("int"),
        lit(n_partitions - 1),
    )
    assigned = lookup(records, broadcast(allocations), date_col).withColumn(
        "_task", partition_id
    )
    return (
        assigned.drop("_start", "_width")
        .repartitionById(n_partitions, "_task")
        .drop("_task")
    )

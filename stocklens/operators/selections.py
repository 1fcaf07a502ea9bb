"""Batch computation of the dashboard panels for all saved filters.

Both the records and the saved filters grow, so they are never joined directly. The records are
pre-aggregated to ``rollups.dashboard_cells``, each distinct filter joins to just the cells that it
selects, and selections with identical filters share the result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    sha2,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from stocklens.functions.aggregates import total
from stocklens.operators import tallies
from stocklens.operators.joins import broadcast_if_small, lookup
from stocklens.session import get_cpu_parallelism
from stocklens.sources.workspace import checkpointed

FILTER_COLUMNS = ["district_names", "categories", "start_date", "end_date"]


def _normalise_selections(selections: DataFrame) -> DataFrame:
    """Convert each filter to canonical form and add its hash as the ``filter`` key."""

    def normalise_array(name: str) -> Column:
        return sort_array(array_distinct(array_compact(name)))

    normalised_columns = {
        "district_names": normalise_array("district_names"),
        "categories": normalise_array("categories"),
        "end_date": coalesce("end_date", "start_date"),
    }
    filter_hash = sha2(to_json(struct(FILTER_COLUMNS)), 256)
    return selections.withColumns(normalised_columns).withColumn("filter", filter_hash)


def _aggregate_by_selection(
    selections: DataFrame, cells: DataFrame, dimension: str, *metrics: Column
) -> DataFrame:
    """Compute ``metrics`` and the stockout rate per selection and ``dimension`` value."""
    normalised = _normalise_selections(selections)
    # Spark estimates the filters' size before the explode, so it might otherwise broadcast them.
    cells = broadcast_if_small(checkpointed(cells))
    per_filter = (
        normalised.select("filter", *FILTER_COLUMNS)
        .distinct()
        .repartition(get_cpu_parallelism(selections.sparkSession), "filter")
        .withColumn("district_name", explode("district_names"))
        .withColumn("category", explode("categories"))
        .transform(lookup, cells, ["district_name", "category"], "inner")
        .where(col("month").between(col("start_date"), col("end_date")))
        .groupBy("filter", dimension)
        .agg(*metrics, tallies.stockout_rate().alias("stockout_rate"))
    )
    selection_filters = normalised.select("selection_id", "filter")
    return lookup(selection_filters, per_filter, "filter", "inner").drop("filter")


def selection_trends(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Return consumption and stockout rate per month for every saved filter."""
    return _aggregate_by_selection(
        selections, cells, "month", total("units").alias("consumption")
    )


def selection_district_stockouts(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the stockout rate per district name for every saved filter, lowest first."""
    return (
        _aggregate_by_selection(selections, cells, "district_name")
        .repartition("selection_id")
        .sortWithinPartitions(
            "selection_id", asc_nulls_last("stockout_rate"), "district_name"
        )
    )


def selection_category_shares(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Return units, value, stockout rate and value share per category for every saved filter."""
    metrics = [total("units").alias("total"), total("value").alias("value")]
    selection_value = F.sum("value").over(Window.partitionBy("selection_id"))
    return (
        _aggregate_by_selection(selections, cells, "category", *metrics)
        .withColumn("value_share", try_divide("value", selection_value))
        .sortWithinPartitions("selection_id", desc("value"), "category")
    )

"""Dashboard queries: filter options, and panels for a single filter or all saved filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklens.operators import rollups, selections, slices
from stocklens.operators.joins import with_districts
from stocklens.operators.records import enrich
from stocklens.operators.slices import Slice
from stocklens.sources.inputs import InputTables

DEFAULT_SLICE = Slice()


def _load_slice(inputs: InputTables, chosen: Slice) -> DataFrame:
    district_names = chosen.district_names
    if district_names is None:
        reporting_districts = slices.filter_referenced(
            inputs.districts, inputs.records, "district_id"
        )
        district_names = slices.default_district_names(reporting_districts)
    # Filter by district first, since the join to products may require a shuffle.
    districts = inputs.districts.where(col("name").isin(list(district_names)))
    enriched = enrich(
        with_districts(inputs.records, districts, "left_semi"),
        inputs.products,
        districts,
    )
    return slices.apply_slice(
        enriched, district_names, chosen.categories, chosen.start, chosen.end
    )


def _selections_and_cells(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    return inputs.read("dashboard_selections"), rollups.dashboard_cells(*inputs.star)


def slice_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district name, category and month filter options, with their defaults."""
    return slices.slice_options(*InputTables(spark, data_dir).star)


def slice_rows(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return the records matching the given filter, with their labels and consumption value."""
    return _load_slice(InputTables(spark, data_dir), chosen).select(
        "product_id",
        "product_name",
        "category",
        "district_id",
        col("name").alias("district_name"),
        "month",
        "consumption",
        "stock_end",
        "stockout",
        "consumption_value",
    )


def slice_trend(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return monthly consumption and stockout rate for the given filter."""
    return slices.slice_trend(_load_slice(InputTables(spark, data_dir), chosen))


def slice_by_district(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return the stockout rate by district for the given filter."""
    return slices.slice_by_district(_load_slice(InputTables(spark, data_dir), chosen))


def slice_by_category(
    spark: SparkSession, data_dir: str, chosen: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return units, value, stockout rate and value share by category for the given filter."""
    return slices.slice_by_category(_load_slice(InputTables(spark, data_dir), chosen))


def selection_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly consumption and stockout trend for each saved filter."""
    return selections.selection_trends(
        *_selections_and_cells(InputTables(spark, data_dir))
    )


def selection_district_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockout rate by district for each saved filter."""
    return selections.selection_district_stockouts(
        *_selections_and_cells(InputTables(spark, data_dir))
    )


def selection_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, value, stockout rate and value share by category for each saved filter."""
    return selections.selection_category_shares(
        *_selections_and_cells(InputTables(spark, data_dir))
    )

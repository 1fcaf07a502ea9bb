"""Dashboard panels for a single filter on district names, categories and months."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc,
    isnotnull,
    lit,
    try_divide,
)

from stocklens.functions.aggregates import total
from stocklens.operators import tallies

DEFAULT_DISTRICT_COUNT = 5


@dataclass(frozen=True)
class Slice:
    """A dashboard filter. If ``district_names`` is None, the default districts are used."""

    district_names: Sequence[str] | None = None
    categories: Sequence[str] = ("Antiparasitaire", "Anti-infectieux")
    start: date = date(2024, 1, 1)
    end: date | None = date(2024, 12, 1)


def filter_referenced(master: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Return the master table rows referenced by at least one record."""
    return master.join(records.select(key).distinct(), key, "left_semi")


def default_district_names(df: DataFrame, n: int = DEFAULT_DISTRICT_COUNT) -> list[str]:
    """Return the first ``n`` distinct non-null ``name`` values, ordered by district id."""
    names = (
        df.dropna(subset="name")
        .groupBy("name")
        .agg(F.min("district_id").alias("first_id"))
    )
    return [row["name"] for row in names.orderBy("first_id").take(n)]


def slice_options(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the available filter options, flagging those selected by default."""
    reporting_districts = filter_referenced(districts, records, "district_id")
    is_preselected = col("name").isin(default_district_names(reporting_districts))

    def build_option_columns(
        name: str, value_column: str, is_default: Column
    ) -> list[Column]:
        return [lit(name), col(value_column), is_default]

    names = reporting_districts.select(
        build_option_columns("district", "name", is_preselected)
    )
    categories = filter_referenced(products, records, "product_id").select(
        build_option_columns("category", "category", lit(True))
    )
    month_range = records.agg(
        F.min("month").cast("string").alias("first_month"),
        F.max("month").cast("string").alias("last_month"),
    )
    month_bounds = month_range.unpivot(
        [], month_range.columns, "option_name", "option_value"
    )
    options = (
        month_bounds.withColumn("is_default", lit(True)).union(names).union(categories)
    )
    return options.dropna(subset="option_value").distinct()


def apply_slice(
    enriched: DataFrame,
    district_names: Sequence[str],
    categories: Sequence[str],
    start: date,
    end: date | None = None,
) -> DataFrame:
    """Apply a dashboard filter. ``end`` defaults to ``start``; an empty list matches no rows."""
    return enriched.where(
        col("name").isin(list(district_names))
        & col("category").isin(list(categories))
        & col("month").between(start, end or start)
    )


def slice_trend(sliced: DataFrame) -> DataFrame:
    """Return a slice's consumption and stockout rate per month."""
    return (
        sliced.dropna(subset="month")
        .groupBy("month")
        .agg(
            total("consumption").alias("consumption"),
            avg("stockout").alias("stockout_rate"),
        )
        .orderBy("month")
    )


def slice_by_district(sliced: DataFrame) -> DataFrame:
    """Return a slice's stockout rate per district name, lowest first."""
    return (
        sliced.dropna(subset="name")
        .groupBy(col("name").alias("district_name"))
        .agg(avg("stockout").alias("stockout_rate"))
        .orderBy(asc_nulls_last("stockout_rate"), "district_name")
    )


def slice_by_category(sliced: DataFrame) -> DataFrame:
    """Return a slice's units, value, stockout rate and value share per category."""
    total_value = F.sum("value").over(Window.partitionBy())
    return (
        sliced.dropna(subset="category")
        .groupBy("category")
        .agg(
            total("consumption").alias("total"),
            total("consumption_value").alias("value"),
            avg("stockout").alias("stockout_rate"),
        )
        .withColumn("value_share", try_divide("value", total_value))
        .orderBy(desc("value"), "category")
    )


def dashboard_overview(enriched: DataFrame) -> DataFrame:
    """Build the default view: :func:`slice_panels` for the default districts."""
    default_filter = col("name").isin(default_district_names(enriched)) & isnotnull(
        "month"
    )
    return slice_panels(enriched.where(default_filter))


def slice_panels(sliced: DataFrame) -> DataFrame:
    """Roll up a slice's month, district and category panels from cells aggregated in one scan."""
    cells = tallies.aggregate_records(sliced, "month", "name", "category")
    panels = {"month": col("month").cast("string"), "district": col("name")}
    panel_value = F.sum("total_value").over(Window.partitionBy("panel"))
    return (
        cells.withColumns(panels)
        .unpivot(list(tallies.PRICED_METRICS), [*panels, "category"], "panel", "label")
        .dropna(subset="label")
        .groupBy("panel", "label")
        .agg(*tallies.core_kpis())
        .drop("avg_fill_rate")
        .withColumn("value_share", try_divide("total_value", panel_value))
    )

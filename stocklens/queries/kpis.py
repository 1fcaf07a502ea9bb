"""KPI, rollup and report queries computed directly from the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import estimates, kpis, reports, risk_report, rollups
from stocklens.operators.records import enrich
from stocklens.sources.formats import stored
from stocklens.sources.inputs import InputTables
from stocklens.sources.workspace import resolve_output_dir


def snapshot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the latest month for products in the master table."""
    inputs = InputTables(spark, data_dir)
    return reports.snapshot_kpis(inputs.records, inputs.products)


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by stockout rate in the latest month, highest first."""
    return reports.district_ranking(*InputTables(spark, data_dir).star)


def monthly_trend_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly national consumption, value and stockout rate with year-over-year growth."""
    inputs = InputTables(spark, data_dir)
    return reports.monthly_trend(inputs.records, inputs.products)


def products_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a stockout in any district in the latest month, vital products first."""
    inputs = InputTables(spark, data_dir)
    return reports.products_at_risk(inputs.records, inputs.products)


def district_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption, value, fill rate, stockouts and product count by district and month.

    Only districts in the master table are included.
    """
    return rollups.district_monthly(*InputTables(spark, data_dir).star)


def product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption, value, fill rate and stockouts by product and month.

    Only products in the master table are included.
    """
    inputs = InputTables(spark, data_dir)
    return rollups.product_monthly(inputs.records, inputs.products)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's KPIs per therapeutic category, highest total value first."""
    inputs = InputTables(spark, data_dir)
    return kpis.category_kpis(enrich(inputs.records, inputs.products))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month-over-month change in consumption and stockout rate."""
    inputs = InputTables(spark, data_dir)
    return kpis.month_over_month(enrich(inputs.records, inputs.products))


def monthly_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national KPIs and their month-over-month changes for every calendar month."""
    inputs = InputTables(spark, data_dir)
    return kpis.monthly_kpi_history(inputs.records, inputs.products)


def district_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs per district ID, including unmatched IDs so that totals reconcile."""
    return risk_report.district_kpis(enrich(*InputTables(spark, data_dir).star))


def product_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's national risk score and rank for the latest month."""
    inputs = InputTables(spark, data_dir)
    return risk_report.with_risk_rank(
        risk_report.product_risk(enrich(inputs.records, inputs.products))
    )


def category_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consumption by calendar year and category."""
    inputs = InputTables(spark, data_dir)
    return risk_report.category_yearly(
        risk_report.product_yearly(inputs.records, inputs.products)
    )


def category_year_pivot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] | None = (2022, 2023, 2024, 2025),
) -> DataFrame:
    """Write yearly consumption per category in long format and return it pivoted by year.

    If ``years`` is None, the pivot has a column for each year in the data.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    yearly_df = stored(
        category_yearly(spark, data_dir), f"{output_dir}/category_yearly"
    )
    return risk_report.category_year_pivot(yearly_df, years)


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a KPI cube over district, category and month, including subtotals."""
    return rollups.kpi_cube(*InputTables(spark, data_dir).star)


def approx_products_in_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing-year distinct count of out-of-stock products per district and month."""
    return estimates.approx_products_in_stockout(InputTables(spark, data_dir).records)


def approx_cover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days-of-stock quantiles per category and month, as the mean hides the spread."""
    inputs = InputTables(spark, data_dir)
    return estimates.approx_cover_quantiles(inputs.records, inputs.products)


def approx_category_preview(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate all-time stockout rate per category from a random sample, with a margin of error."""
    inputs = InputTables(spark, data_dir)
    sample_df = estimates.sample_stored_rows(inputs.records, fraction)
    return estimates.category_preview(sample_df, inputs.products)


def per_capita_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per capita consumption by district and category with the national rate."""
    return rollups.per_capita_demand(*InputTables(spark, data_dir).star)

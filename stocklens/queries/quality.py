"""Data quality checks for the records and master tables."""

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import constraints, namesakes, panel, quality
from stocklens.sources.inputs import InputTables


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, product and district counts, the all-time stockout rate and month range."""
    return quality.dataset_profile(*InputTables(spark, data_dir).star)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage's checks: negative consumption, missing values and duplicate keys."""
    return quality.validation_report(*InputTables(spark, data_dir).star)


def district_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality checks by district and month to trace the source of bad records."""
    inputs = InputTables(spark, data_dir)
    return quality.district_quality_scorecard(inputs.records, inputs.products)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate record keys, distinguishing exact duplicates from conflicting values."""
    return quality.duplicate_keys(InputTables(spark, data_dir).records)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all declared key, not-null, check and string length constraints."""
    return constraints.constraint_report(*InputTables(spark, data_dir).star)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose product or district ID is missing from the master tables."""
    return quality.orphan_rows(*InputTables(spark, data_dir).star)


def unlisted_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs missing from the master tables, each with its most likely valid match."""
    inputs = InputTables(spark, data_dir)
    product_matches_df = quality.unlisted_id_matches(
        inputs.records, inputs.products, "product_id"
    )
    district_matches_df = quality.unlisted_id_matches(
        inputs.records, inputs.districts, "district_id"
    )
    return product_matches_df.union(district_matches_df)


def stock_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose closing stock or stockout flag is inconsistent with the balance."""
    return quality.stock_balance_audit(InputTables(spark, data_dir).records)


def complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand for every product, district and month, zero-filling missing combinations."""
    return panel.complete_panel(*InputTables(spark, data_dir).star)


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of its expected products each district reported per month.

    Missing records can mask stockouts.
    """
    inputs = InputTables(spark, data_dir)
    return panel.reporting_completeness(inputs.records, inputs.districts)


def opening_stock_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose opening stock differs from the previous month's closing stock.

    Records are compared within each product-district pair.
    """
    return quality.opening_stock_breaks(InputTables(spark, data_dir).records)


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group potential duplicate products that appear under different IDs or spellings."""
    return namesakes.duplicate_product_groups(InputTables(spark, data_dir).products)

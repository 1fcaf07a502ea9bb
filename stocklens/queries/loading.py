"""Batch jobs that load uploads and reports into persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stocklens import schemas
from stocklens.operators import corrections, prices, quality, rollups, uploads
from stocklens.operators.months import by_calendar_month, fetch_max_month
from stocklens.operators.records import MISSING_COLUMN_DEFAULTS
from stocklens.plans import loads, merges
from stocklens.sources.bucketed import estimate_num_buckets, write_bucketed
from stocklens.sources.formats import stored
from stocklens.sources.inputs import InputTables
from stocklens.sources.partitioned import PartitionedTable, RecordTable
from stocklens.sources.workspace import resolve_output_dir


def load_constrained_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load records, products and districts with constraints enforced; return the valid records."""
    output_dir = resolve_output_dir(spark, out_dir)
    tables = loads.load_constrained_tables(
        *InputTables(spark, data_dir).star, output_dir
    )
    return tables["consumption_monthly"]


def read_consumption_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert uploaded consumption CSV files to Parquet and quarantine malformed lines."""
    uploads_df = InputTables(spark, data_dir).read("consumption_files")
    output_dir = f"{resolve_output_dir(spark, out_dir)}/consumption_uploads"
    return loads.convert_uploads(
        uploads_df, schemas.RECORDS_SCHEMA, output_dir, MISSING_COLUMN_DEFAULTS
    )


def read_product_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert uploaded product CSV files to Parquet and quarantine malformed lines."""
    uploads_df = InputTables(spark, data_dir).read("product_files")
    output_dir = f"{resolve_output_dir(spark, out_dir)}/product_uploads"
    return loads.convert_uploads(uploads_df, schemas.PRODUCTS_SCHEMA, output_dir)


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed consumption CSV lines with a rejection reason for senders to review."""
    uploads_df = InputTables(spark, data_dir).read("consumption_files")
    path = f"{resolve_output_dir(spark, out_dir)}/consumption_uploads/quarantine"
    return stored(
        uploads.bad_lines(uploads.parse_uploads(uploads_df, schemas.RECORDS_SCHEMA)),
        path,
    )


def upload_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count unchanged, updated and new records in the uploads before they are merged."""
    uploaded_records_df = read_consumption_csv(spark, data_dir, out_dir)
    return quality.upload_reconciliation(
        uploaded_records_df, InputTables(spark, data_dir).records
    )


def store_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records partitioned by month, reload the latest partition, and summarise the table."""
    records_df = InputTables(spark, data_dir).records
    table = merges.write_by_month(
        records_df, f"{resolve_output_dir(spark, out_dir)}/consumption_by_month"
    )
    if latest_month := fetch_max_month(records_df):
        merges.reload_month(table, records_df, latest_month)
    return (
        by_calendar_month(table.read())
        .groupBy("month", "district_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("consumption").alias("total_consumption"),
            count_if(col("stockout") == 1).alias("stockout_rows"),
        )
    )


def store_by_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bucket records and products by product ID, then compute all-time totals without a shuffle."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/by_product"
    bucket_spec = "product_id", estimate_num_buckets(inputs.records)
    records_df = write_bucketed(
        inputs.records, f"{output_dir}/records", *bucket_spec, ["district_id"]
    )
    products_df = write_bucketed(
        inputs.products, f"{output_dir}/products", *bucket_spec, ["product_name"]
    )
    return rollups.product_lifetime_totals(records_df, products_df)


def upsert_consumption_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected reports into the target table, creating it if missing."""
    inputs = InputTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    table = RecordTable(
        spark, f"{output_dir}/merged_consumption", schemas.MERGED_RECORDS_SCHEMA
    )
    table.create_if_missing(corrections.mergeable(inputs.records))
    merges.upsert_reports(table, inputs.reports, f"{output_dir}/quarantined_reports")
    return table.read().drop("reported_at")


def upsert_product_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded products into the product master table, enforcing its constraints."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/catalogue"
    return loads.update_catalogue(
        inputs.products, inputs.read("product_files"), output_dir
    )


def value_at_historic_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the product price history and value the reports at historical and current prices."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/price_history"
    price_history_df = loads.update_price_history(
        inputs.products, inputs.read("product_files"), output_dir
    )
    return prices.value_reports(inputs.reports, price_history_df)


def repair_stock_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair IDs, dates, duplicates and balances; log each change and quarantine unfixable rows."""
    output_dir = f"{resolve_output_dir(spark, out_dir)}/repairs"
    return loads.repair_records(*InputTables(spark, data_dir).star, output_dir)


def refresh_product_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly product mart from the reports, creating it if missing.

    Merged records are persisted alongside the mart, so each incremental load builds on prior loads.
    """
    inputs = InputTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    mart = PartitionedTable(
        spark, f"{output_dir}/current_product_monthly", merges.REFRESHABLE_MART
    )
    records_table = RecordTable(
        spark, f"{mart.path}_records", schemas.MERGED_RECORDS_SCHEMA
    )
    records_table.create_if_missing(corrections.mergeable(inputs.records))
    mart.create_if_missing(
        merges.refreshable_rows(records_table.read(), inputs.products)
    )
    affected_months = merges.upsert_reports(
        records_table, inputs.reports, f"{output_dir}/quarantined_reports"
    )
    merges.refresh_product_monthly(
        mart, records_table.read(affected_months), inputs.reports, inputs.products
    )
    return mart.read()


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restatements of published monthly national KPIs due to late and corrected reports."""
    inputs = InputTables(spark, data_dir)
    return corrections.kpi_restatements(inputs.records, inputs.reports)

"""Streaming jobs that process all available input files and return their persisted output.

Each job reads from the input table's path, or from ``inbox`` if set, with at most
``files_per_batch`` files per micro-batch. New data arrives as new files, and each file is read
once. Reusing the ``out_dir`` of a previous run resumes from that run's checkpoint.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stocklens.schemas import INPUT_SCHEMAS
from stocklens.sources.inputs import InputTables
from stocklens.sources.marts import Marts
from stocklens.sources.workspace import resolve_output_dir
from stocklens.streaming import marts, reports, stockouts, uploads
from stocklens.streaming.job import MAX_FILES_PER_BATCH, read_file_stream


@dataclass(frozen=True)
class StreamSourceConfig:
    """File source settings: an optional path override and the maximum files per micro-batch."""

    inbox: str | None = None
    files_per_batch: int = MAX_FILES_PER_BATCH

    def of(self, inputs: InputTables, table: str = "consumption_reports") -> DataFrame:
        path = self.inbox or inputs.path(table)
        return read_file_stream(
            inputs.spark, path, INPUT_SCHEMAS[table], self.files_per_batch
        )


def stream_enrich_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Enrich incoming reports and append each exactly once."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/enrich_stream"
    job = reports.ReportEnrichmentJob(
        spark, output_dir, inputs.products, inputs.districts
    )
    return job.catch_up(feed.of(inputs))


def stream_upsert_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Upsert incoming reports into the records table; corrections overwrite earlier values."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/upsert_stream"
    return reports.RecordUpsertJob(spark, output_dir).catch_up(feed.of(inputs))


def stream_district_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Incrementally update monthly district KPIs, retracting values superseded by corrections."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/district_stream"
    job = reports.DistrictKpiJob(spark, output_dir, inputs.products, inputs.districts)
    return job.catch_up(feed.of(inputs))


def stream_daily_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Run data quality checks on incoming reports and count violations per day."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/validation_stream"
    job = reports.DailyValidationJob(
        spark, output_dir, inputs.products, inputs.districts
    )
    return job.catch_up(feed.of(inputs))


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Maintain the open alerts table, raising and clearing alerts as reports arrive."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/alert_stream"
    return stockouts.OpenAlertsJob(spark, output_dir, inputs.products).catch_up(
        feed.of(inputs)
    )


def stream_open_stockouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Track open stockouts per product-district pair and their duration in consecutive months."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/stockout_stream"
    return stockouts.OpenStockoutsJob(spark, output_dir).catch_up(feed.of(inputs))


def stream_update_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Apply each micro-batch to all seven marts as an incremental load; return control totals."""
    inputs = InputTables(spark, data_dir)
    target_marts = Marts(spark, resolve_output_dir(spark, out_dir))
    return marts.MartUpdateJob(inputs, target_marts).catch_up(feed.of(inputs))


def stream_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feed: StreamSourceConfig = StreamSourceConfig(),
) -> DataFrame:
    """Ingest incoming consumption CSV uploads, skipping duplicate files and writing a load log."""
    inputs = InputTables(spark, data_dir)
    output_dir = f"{resolve_output_dir(spark, out_dir)}/upload_stream"
    return uploads.CsvIngestionJob(spark, output_dir).catch_up(
        feed.of(inputs, "consumption_files")
    )

"""Full and per-stage mart builds, and queries served from the persisted marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocklens.forecasting.backtest import best_model_first
from stocklens.operators import alerts, slices
from stocklens.operators.months import fetch_max_month
from stocklens.operators.slices import Slice
from stocklens.plans import build, deliveries, exports, stages
from stocklens.plans.dashboard import build_dashboard_tables
from stocklens.schemas import MART_SCHEMAS
from stocklens.sources import files
from stocklens.sources import marts as stored_marts
from stocklens.sources.inputs import InputTables
from stocklens.sources.marts import Marts, mart_sizes
from stocklens.sources.raw import RawFiles
from stocklens.sources.workspace import resolve_output_dir


def _ensure_enriched(spark: SparkSession, data_dir: str, out_dir: str | None) -> Marts:
    """Return the marts in ``out_dir``, building ``enriched`` first if it is missing or stale."""
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    if not marts.is_current("enriched"):
        marts.mark_all_outdated()
        stages.write_enriched(
            *build.restart_tables(InputTables(spark, data_dir), marts), marts
        )
    return marts


def ingest_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land records, products and districts as raw CSV and Parquet files, then profile the files."""
    raw_files = RawFiles(spark, f"{resolve_output_dir(spark, out_dir)}/raw")
    raw_files.land(*InputTables(spark, data_dir).star)
    return stages.profile_raw_files(raw_files)


def clean_and_enrich(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and enrich the records, then write the enriched mart and both monthly rollups."""
    inputs = InputTables(spark, data_dir)
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    raw_files = RawFiles(spark, f"{marts.root}/raw")
    raw_files.land_master_lists(inputs.products, inputs.districts)
    build.discard_deliveries(marts)
    stages.clean(inputs.records, raw_files.products(), raw_files.districts(), marts)
    return marts.read("enriched")


def clean_raw_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean loosely typed raw files and write the enriched mart and both monthly rollups.

    ``data_dir`` contains products.csv, districts.csv and consumption_monthly.parquet, which are not
    modified. Months are parsed first, so an invalid value fails the job before any mart is
    overwritten.
    """
    records_df, products_df, districts_df = RawFiles(spark, data_dir).conformed()
    fetch_max_month(records_df)
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    build.discard_deliveries(marts)
    stages.clean(records_df, products_df, districts_df, marts)
    return marts.read("enriched")


def compute_global_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest month's national and per-category KPIs and return the national row."""
    marts = _ensure_enriched(spark, data_dir, out_dir)
    stages.compute_kpis(marts)
    return marts.read("global_kpis")


def forecast_top_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest a boosted model for each of the top 20 products by consumption and write results."""
    inputs = InputTables(spark, data_dir)
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    if not marts.is_current("product_monthly"):
        if marts.is_current("enriched"):
            stages.rebuild_rollups(marts, ["product_monthly"])
        else:
            stages.write_rollups(
                *build.restart_tables(inputs, marts), marts, ["product_monthly"]
            )
    stages.forecast(marts)
    return best_model_first(marts.read("forecast_results"))


def generate_stockout_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest month's stockout alerts with their reorder quantities."""
    marts = _ensure_enriched(spark, data_dir, out_dir)
    stages.raise_alerts(marts)
    return alerts.sort_by_urgency(marts.read("alerts"))


def build_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every stage, write all seven marts and return their sizes."""
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    build.build_marts(InputTables(spark, data_dir), marts)
    return mart_sizes({name: marts.read(name) for name in MART_SCHEMAS})


def build_missing_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build only incomplete marts and return all mart sizes, flagging those built in this run."""
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    built_names = build.build_marts(
        InputTables(spark, data_dir), marts, if_missing=True
    )
    sizes_df = mart_sizes({name: marts.read(name) for name in MART_SCHEMAS})
    return sizes_df.withColumn("was_built", col("mart").isin(built_names))


def update_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge reports and product uploads into all marts and return control totals.

    ``data_dir`` must contain districts, plus reports, product uploads or both. Its records and
    products are read only on the first run for ``out_dir`` and the first run after a full build.
    """
    inputs = InputTables(spark, data_dir)
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    deliveries.begin_deliveries(inputs, marts)
    reports_df, product_files_df = (
        inputs.read(table) if files.exists(spark, inputs.path(table)) else None
        for table in ("consumption_reports", "product_files")
    )
    deliveries.deliver(marts, inputs.districts, reports_df, product_files_df)
    return stored_marts.mart_totals(marts)


def load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the marts in ``data_dir`` as SQL views and list them without writing any data.

    A missing or stale mart reads as empty. Raises an error if no mart is up to date.
    """
    stored_marts.load_marts(spark, data_dir)
    current_names = list(filter(Marts(spark, data_dir).is_current, MART_SCHEMAS))
    sizes_df = mart_sizes({name: spark.table(name) for name in MART_SCHEMAS})
    is_stored = col("mart").isin(current_names).alias("is_stored")
    return sizes_df.select("mart", is_stored, "n_rows", "n_columns")


def product_risk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the ten highest-risk products along with district KPIs and yearly consumption."""
    marts = _ensure_enriched(spark, data_dir, out_dir)
    return exports.export_risk_report(
        marts.read("enriched"), f"{marts.root}/risk_report"
    )


def dashboard_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the dashboard's three overview panels from the persisted enriched mart."""
    return slices.dashboard_overview(
        _ensure_enriched(spark, data_dir, out_dir).read("enriched")
    )


def dashboard_from_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chosen: Slice = Slice(),
    level: str | None = None,
    part: str = "panels",
) -> DataFrame:
    """Build dashboard tables from the marts, filtered by district, category, date and risk level.

    The marts are built first only if the enriched mart is missing or stale. ``part`` selects the
    table to return: panels, kpis, forecasts, forecast_summary, alert_counts or critical_alerts.
    Each table is also registered as a temporary view named ``dashboard_<part>``.
    """
    marts = Marts(spark, resolve_output_dir(spark, out_dir))
    if not marts.is_current("enriched"):
        build.build_marts(InputTables(spark, data_dir), marts, if_missing=True)
    tables = build_dashboard_tables(marts, chosen, level)
    for name, df in tables.items():
        df.createOrReplaceTempView(f"dashboard_{name}")
    return tables[part]

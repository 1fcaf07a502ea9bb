"""Mart build stages. Each can run independently from the previous stage's stored output."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from stocklens import schemas
from stocklens.forecasting.backtest import forecast_results
from stocklens.operators import alerts, kpis, quality, rollups, tallies
from stocklens.operators.bands import with_products_in_bands
from stocklens.operators.joins import broadcast_if_small
from stocklens.operators.months import fetch_max_month
from stocklens.operators.records import enrich
from stocklens.session import cached, run_together
from stocklens.sources.marts import Marts
from stocklens.sources.raw import RawFiles

log = logging.getLogger(__name__)

ROLLUP_MARTS = ("district_monthly", "product_monthly")
KPI_MARTS = ("global_kpis", "category_kpis")


def profile_raw_files(raw: RawFiles) -> DataFrame:
    """Profile the CSV and Parquet copies of the raw records. Their metrics should match."""
    products = raw.products()
    districts = raw.districts()

    def profile(file_format: str) -> DataFrame:
        metrics = quality.dataset_profile(raw.records(file_format), products, districts)
        return metrics.select(lit(file_format).alias("fact_format"), "*")

    return profile("csv").union(profile("parquet"))


def _log_validation_results(report: DataFrame) -> dict[str, int]:
    violations = {row["check_name"]: row["violations"] for row in report.collect()}
    log.log(
        logging.WARNING if any(violations.values()) else logging.INFO,
        "validation: %s",
        violations,
    )
    return violations


def _write_concurrently(
    marts: Marts, tables: dict[str, DataFrame], mart_names: Collection[str]
) -> None:
    writes = [
        partial(marts.write, name, df)
        for name, df in tables.items()
        if name in mart_names
    ]
    run_together(marts.spark, *writes)


def _monthly_aggregates(records: DataFrame, products: DataFrame) -> DataFrame:
    key_aggregates = tallies.aggregate_by_record_key(records)
    return tallies.aggregate_by_id_month(
        tallies.price_key_aggregates(key_aggregates, products)
    )


def _build_rollups(
    monthly: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    mart_names: Collection[str],
) -> dict[str, DataFrame]:
    by_product, by_district = (
        tallies.filter_by_id_column(monthly, name) for name in schemas.PAIR_KEY
    )
    tables = {}
    if "district_monthly" in mart_names:
        district_rollup = rollups.district_monthly_from_aggregates(
            by_district, districts
        )
        tables["district_monthly"] = district_rollup.hint("rebalance", "month")
    if "product_monthly" in mart_names:
        tables["product_monthly"] = rollups.product_monthly_partitioned(
            by_product, products
        )
    return tables


def _enriched_by_month(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    enriched = enrich(
        records, products, broadcast_if_small(districts), with_products_in_bands
    )
    # Sorting by product lets Parquet run-length encode the product attributes.
    return enriched.sortWithinPartitions("month", "product_id")


def _filter_to_record_months(df: DataFrame, records: DataFrame) -> DataFrame:
    months = [row["month"] for row in records.select("month").distinct().collect()]
    return df.where(col("month").isin(months) | (isnull("month") & lit(None in months)))


def write_enriched(
    records: DataFrame, products: DataFrame, districts: DataFrame, marts: Marts
) -> None:
    """Write the enriched mart, clustered by month. Large months are split across tasks."""
    marts.write("enriched", _enriched_by_month(records, products, districts))


def write_rollups(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    marts: Marts,
    mart_names: Collection[str] = ROLLUP_MARTS,
) -> None:
    """Write one or both monthly rollups."""
    with cached(_monthly_aggregates(records, products)) as monthly:
        _write_concurrently(
            marts, _build_rollups(monthly, products, districts, mart_names), mart_names
        )


def clean(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    marts: Marts,
    incremental: bool = False,
    mart_names: Collection[str] = ROLLUP_MARTS,
) -> dict[str, int]:
    """Write the enriched records and the monthly rollups in ``mart_names`` (both by default).

    The records are shuffled once, for enrichment. Rollups and validation share aggregates of the
    written data by id and month. Violation counts are logged and returned; they neither fail the
    stage nor drop rows. With ``incremental``, ``records`` must contain complete months. Only those
    months are overwritten in the marts.
    """
    marts.mark_all_outdated()
    if incremental:
        marts.restate("enriched", _enriched_by_month(records, products, districts))
        enriched = _filter_to_record_months(marts.read("enriched"), records)
    else:
        write_enriched(records, products, districts, marts)
        enriched = marts.read("enriched")

    def write_rollup(name: str, df: DataFrame, monthly: DataFrame) -> None:
        if incremental:
            empty_months = (
                monthly.select("month")
                .distinct()
                .subtract(df.select("month").distinct())
            )
            marts.restate(name, df, [row["month"] for row in empty_months.collect()])
        else:
            marts.write(name, df)

    with cached(
        tallies.aggregate_enriched(enriched, districts, **quality.enriched_violations())
    ) as monthly:
        tables = _build_rollups(monthly, products, districts, mart_names)
        report = quality.validation_report_from_aggregates(
            tallies.filter_by_id_column(monthly, "district_id")
        )
        writes = (
            partial(write_rollup, name, df, monthly) for name, df in tables.items()
        )
        return run_together(
            marts.spark, partial(_log_validation_results, report), *writes
        )[0]


def rebuild_rollups(marts: Marts, mart_names: Collection[str] = ROLLUP_MARTS) -> None:
    """Rebuild rollups using only the enriched mart, so that they are consistent with it."""
    enriched = marts.read("enriched")
    records = enriched.select(schemas.RECORDS_SCHEMA.names)
    products = enriched.select(schemas.PRODUCTS_SCHEMA.names).distinct()
    districts = enriched.select(schemas.DISTRICTS_SCHEMA.names).distinct()
    write_rollups(records, products, districts, marts, mart_names)


def compute_kpis(
    marts: Marts,
    mart_names: Collection[str] = KPI_MARTS,
    latest_month: date | None = None,
) -> None:
    """Write the latest month's national KPIs and their breakdown by category."""
    enriched = marts.read("enriched")
    latest_month = latest_month or fetch_max_month(enriched)
    tables = {
        "global_kpis": kpis.global_kpis(enriched, as_of=latest_month),
        "category_kpis": kpis.category_kpis(enriched, as_of=latest_month),
    }
    _write_concurrently(marts, tables, mart_names)


def forecast(marts: Marts) -> None:
    """Write backtest results for the top products by consumption."""
    marts.write("forecast_results", forecast_results(marts.read("product_monthly")))


def raise_alerts(marts: Marts, latest_month: date | None = None) -> dict[str, int]:
    """Write the latest month's alerts sorted by urgency, then log and return their counts."""
    alerts_df = alerts.build_alerts(marts.read("enriched"), as_of=latest_month)
    marts.write("alerts", alerts.sort_by_urgency(alerts_df))
    counts = alerts.alert_counts(marts.read("alerts")).first().asDict()
    log.info("alerts: %s", counts)
    return counts

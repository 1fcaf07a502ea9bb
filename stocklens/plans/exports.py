"""Jobs that export results for external consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from stocklens import schemas
from stocklens.operators import alerts, risk_report
from stocklens.operators.joins import with_districts
from stocklens.schemas import LONG, TEXT
from stocklens.session import run_together
from stocklens.sources.formats import read_csv, stored, write_csv, write_parquet

ORDER_LIST_SCHEMA = schemas.schema(
    district_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    criticality=TEXT,
    order_units=LONG,
    order_value_fcfa=LONG,
)


def export_order_lists(
    records: DataFrame, products: DataFrame, districts: DataFrame, path: str
) -> DataFrame:
    """Overwrite ``path`` with CSV orders partitioned by district, and return them as read back.

    The district id is also kept as a data column, so each file is self-contained when shared.
    """
    empty_to_null = {
        name: nullif(name, lit("")) for name in ("product_name", "criticality")
    }
    orders = (
        with_districts(alerts.priced_orders(records, products), districts, "left_semi")
        .withColumns(empty_to_null)
        .select(*ORDER_LIST_SCHEMA.names, col("district_id").alias("district"))
        .hint("rebalance", "district")
    )
    write_csv(orders, path, partition_by=["district"])
    return read_csv(records.sparkSession, path, ORDER_LIST_SCHEMA)


def export_risk_report(enriched: DataFrame, folder: str) -> DataFrame:
    """Write the risk report tables to ``folder`` and return the highest-risk products."""

    def write_yearly_consumption() -> None:
        yearly = stored(
            risk_report.category_yearly(enriched), f"{folder}/category_yearly"
        )
        write_parquet(
            risk_report.category_year_pivot(yearly), f"{folder}/category_year_pivot"
        )

    top_risks, *_ = run_together(
        enriched.sparkSession,
        lambda: stored(
            risk_report.top_risk_products(enriched), f"{folder}/top_risk_products"
        ),
        lambda: write_parquet(
            risk_report.district_kpis(enriched), f"{folder}/district_kpis"
        ),
        write_yearly_consumption,
    )
    return top_risks.orderBy("rank_no")

"""Catalogue price history (SCD Type 2) and point-in-time valuation of reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, struct, when

from stocklens import schemas
from stocklens.functions import stock
from stocklens.operators.corrections import winning_reports
from stocklens.operators.uploads import LINE_ID
from stocklens.schemas import INT, LONG, RECORD_KEY, TEXT, TIMESTAMP

PRICE_LINES_SCHEMA = schemas.schema(
    file_id=LONG,
    line_no=INT,
    uploaded_at=TIMESTAMP,
    product_id=TEXT,
    unit_cost_fcfa=LONG,
)


def price_lines(changes: DataFrame) -> DataFrame:
    """Return the accepted catalogue lines that set a price, including an explicit null."""
    return changes.where(isnull("reason") & col("unit_cost_fcfa_sent")).to(
        PRICE_LINES_SCHEMA
    )


def price_periods(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Build each product's constant-price periods as ``[valid_from, valid_to)`` intervals.

    The first period has a null start and the master list price, which is null for an unknown
    product. The last has a null end. For lines with the same timestamp, the last line of the latest
    file takes precedence.
    """
    price_updates = lines.groupBy(
        "product_id", col("uploaded_at").alias("valid_from")
    ).agg(
        F.max(struct(*LINE_ID, "unit_cost_fcfa"))["unit_cost_fcfa"].alias(
            "unit_cost_fcfa"
        )
    )
    updated_ids = lines.select("product_id").distinct()
    initial_prices = products.select("product_id", "unit_cost_fcfa").join(
        updated_ids, "product_id", "full"
    )
    window = Window.partitionBy("product_id").orderBy("valid_from")
    is_same_price = col("unit_cost_fcfa").eqNullSafe(lag("unit_cost_fcfa").over(window))
    return (
        price_updates.unionByName(initial_prices, allowMissingColumns=True)
        .withColumn("begins_period", isnull("valid_from") | ~is_same_price)
        .where("begins_period")
        .withColumn("valid_to", lead("valid_from").over(window))
        .select("product_id", "unit_cost_fcfa", "valid_from", "valid_to")
    )


def value_reports(reports: DataFrame, periods: DataFrame) -> DataFrame:
    """Value each key's latest report at the price as of ``reported_at`` and the current price."""
    is_current = isnull("valid_to")
    current_price = F.max(when(is_current, col("unit_cost_fcfa"))).over(
        Window.partitionBy("product_id")
    )
    prices = periods.withColumn("unit_cost_now", current_price).withColumnsRenamed(
        {"product_id": "priced_id", "unit_cost_fcfa": "unit_cost_then"}
    )
    join_conditions = [
        col("product_id").eqNullSafe(col("priced_id")),
        isnull("valid_from") | (col("valid_from") <= col("reported_at")),
        is_current | (col("reported_at") < col("valid_to")),
    ]
    value_cols = [
        stock.consumption_value(col("consumption"), col(f"unit_cost_{suffix}")).alias(
            f"value_{suffix}_fcfa"
        )
        for suffix in ("then", "now")
    ]
    base_cols = [
        *RECORD_KEY,
        "report_id",
        "consumption",
        "unit_cost_then",
        "unit_cost_now",
    ]
    return (
        winning_reports(reports)
        .join(prices, join_conditions, "left")
        .select(*base_cols, *value_cols)
    )

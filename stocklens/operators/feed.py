"""Operators for the stock report feed, in which a report may be delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from stocklens import schemas
from stocklens.functions.dates import month_index, utc_date
from stocklens.operators.joins import with_listed_flag
from stocklens.operators.quality import count_null_cells
from stocklens.operators.records import enrich, without_nan
from stocklens.schemas import RECORD_KEY

# Reports are normally issued the following month; a lag of at least this many months is overdue.
OVERDUE_MONTHS = 2

_COUNT_COLUMNS = (
    "n_reports",
    "n_redelivered",
    "n_negative",
    "n_incomplete",
    "n_unlisted",
    "n_overdue",
)
DAILY_VALIDATION_SCHEMA = schemas.schema(
    report_day=schemas.DATE, **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG)
)


def enrich_reports(
    reports: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return each report's main fields, enriched with dimension attributes and stock metrics."""
    return enrich(reports, products, districts).select(
        "report_id",
        "reported_at",
        *RECORD_KEY,
        "product_name",
        "category",
        "criticality",
        col("name").alias("district_name"),
        "consumption",
        "stock_end",
        "stockout",
        "fill_rate",
        "days_of_stock",
        "consumption_value",
    )


def daily_validation(
    reports: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count reports, redeliveries and data quality violations per UTC report date.

    Accepts batch or streaming input. Violations are counted after deduplicating by ``report_id``.
    """
    dated = without_nan(reports).withColumn("report_day", utc_date("reported_at"))
    checks = {
        "n_negative": col("consumption") < 0,
        "n_incomplete": count_null_cells(schemas.RECORDS_SCHEMA.names) > 0,
        "n_unlisted": ~col("product_listed") | ~col("district_listed"),
        "n_overdue": month_index("report_day") - month_index("month") >= OVERDUE_MONTHS,
    }
    checked = (
        dated.dropDuplicates(["report_id"])
        .transform(with_listed_flag, products, "product_id", "product_listed")
        .transform(with_listed_flag, districts, "district_id", "district_listed")
        .select(
            "report_day",
            "report_id",
            *(check.alias(name) for name, check in checks.items()),
        )
    )
    # Add one row with a null report_id per delivery so that redeliveries can be counted.
    combined = checked.unionByName(dated.select("report_day"), allowMissingColumns=True)
    return combined.groupBy("report_day").agg(
        count("report_id").alias("n_reports"),
        (count_if(isnull("report_id")) - count("report_id")).alias("n_redelivered"),
        *(count_if(name).alias(name) for name in checks),
    )

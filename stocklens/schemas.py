"""Schemas and shared constants for the input tables and marts.

A *record* is one row of stock data for a product, district and month. A *pair* is a
product-district combination. A *report* is a record received from the feed, with an ID and a
timestamp.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Allowed product criticality values, most critical first.
VITAL = "Vital"
ESSENTIAL = "Essentiel"
NON_ESSENTIAL = "Non-essentiel"
CRITICALITIES = (VITAL, ESSENTIAL, NON_ESSENTIAL)

PAIR_KEY = ["product_id", "district_id"]
RECORD_KEY = [*PAIR_KEY, "month"]
QUANTITY_COLUMNS = ["consumption", "stock_beginning", "orders_received", "stock_end"]
RECORD_VALUE_COLUMNS = [*QUANTITY_COLUMNS, "stockout", "rainfall_mm"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``columns``, deduplicated by field name."""
    field_types = {
        field.name: field.dataType for base in base_schemas for field in base
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


PRODUCTS_SCHEMA = schema(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    unit_cost_fcfa=LONG,
    lead_time_days=LONG,
    shelf_life_months=LONG,
    criticality=TEXT,
)
DISTRICTS_SCHEMA = schema(district_id=TEXT, name=TEXT, pop=LONG, lat=DOUBLE, lon=DOUBLE)
RECORDS_SCHEMA = schema(
    product_id=TEXT,
    district_id=TEXT,
    month=DATE,
    consumption=LONG,
    stock_beginning=LONG,
    orders_received=LONG,
    stock_end=LONG,
    stockout=INT,
    rainfall_mm=DOUBLE,
)
REPORTS_SCHEMA = schema(schema(report_id=LONG, reported_at=TIMESTAMP), RECORDS_SCHEMA)
UPLOADS_SCHEMA = schema(
    file_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP, content=TEXT
)
SELECTIONS_SCHEMA = schema(
    selection_id=LONG,
    district_names=ArrayType(TEXT),
    categories=ArrayType(TEXT),
    start_date=DATE,
    end_date=DATE,
)

INPUT_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "consumption_monthly": RECORDS_SCHEMA,
    "consumption_reports": REPORTS_SCHEMA,
    "consumption_files": UPLOADS_SCHEMA,
    "product_files": UPLOADS_SCHEMA,
    "dashboard_selections": SELECTIONS_SCHEMA,
}

# Merged records. Both lineage columns are null unless the row came from a report.
MERGED_RECORDS_SCHEMA = schema(RECORDS_SCHEMA, report_id=LONG, reported_at=TIMESTAMP)

# Merged products. The lineage columns identify the uploaded line that last wrote the row, if any.
MERGED_PRODUCTS_SCHEMA = schema(
    PRODUCTS_SCHEMA, uploaded_at=TIMESTAMP, file_id=LONG, line_no=INT
)

MART_SCHEMAS = {
    "enriched": schema(
        RECORDS_SCHEMA,
        PRODUCTS_SCHEMA,
        DISTRICTS_SCHEMA,
        year=INT,
        month_num=INT,
        quarter=INT,
        fill_rate=DOUBLE,
        days_of_stock=DOUBLE,
        consumption_value=LONG,
    ),
    "district_monthly": schema(
        DISTRICTS_SCHEMA,
        month=DATE,
        total_consumption=LONG,
        total_value=LONG,
        avg_fill_rate=DOUBLE,
        stockout_count=LONG,
        stockout_rate=DOUBLE,
        n_products=LONG,
    ),
    "product_monthly": schema(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        criticality=TEXT,
        month=DATE,
        total_consumption=LONG,
        total_value=LONG,
        avg_fill_rate=DOUBLE,
        stockout_rate=DOUBLE,
        n_districts_stockout=LONG,
    ),
    "global_kpis": schema(
        report_month=TEXT,
        total_consumption=LONG,
        total_value_fcfa=LONG,
        overall_fill_rate=DOUBLE,
        overall_stockout_rate=DOUBLE,
        products_in_stockout=LONG,
        districts_affected=LONG,
        critical_stockouts=LONG,
        consumption_mom_change=DOUBLE,
        stockout_mom_change=DOUBLE,
    ),
    "category_kpis": schema(
        category=TEXT,
        total_consumption=LONG,
        total_value=LONG,
        avg_fill_rate=DOUBLE,
        stockout_rate=DOUBLE,
        n_products=LONG,
    ),
    "forecast_results": schema(
        product_id=TEXT,
        product_name=TEXT,
        mape_model=DOUBLE,
        mape_naive=DOUBLE,
        improvement=DOUBLE,
        next_month_forecast=LONG,
    ),
    "alerts": schema(
        product_id=TEXT,
        product_name=TEXT,
        district_id=TEXT,
        district_name=TEXT,
        criticality=TEXT,
        current_stock=LONG,
        days_of_stock=DOUBLE,
        risk_score=INT,
        risk_level=TEXT,
        recommended_order=LONG,
    ),
}

"""Schema enforcement, enrichment and deduplication of stock records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnan,
    lit,
    month,
    quarter,
    raise_error,
    struct,
    when,
    year,
)
from pyspark.sql.types import DataType

from stocklens import schemas
from stocklens.functions import csv_text, stock
from stocklens.functions.dates import utc_date
from stocklens.operators.joins import with_districts, with_products
from stocklens.operators.months import by_calendar_month
from stocklens.operators.tallies import hot_product_condition
from stocklens.schemas import (
    PAIR_KEY,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RECORD_VALUE_COLUMNS,
)
from stocklens.session import estimate_num_partitions

# Default values for record columns that are missing from the input entirely.
MISSING_COLUMN_DEFAULTS = dict.fromkeys([*QUANTITY_COLUMNS, "stockout"], 0)


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return rows.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    )


def _parse_string_column(name: str, dtype: DataType) -> Column:
    text = col(name)
    # A cast would parse a truncated date such as "2023" as the first of January.
    parse_error = raise_error(concat(lit(f"unreadable {name}: "), text))
    fallback = parse_error if dtype == schemas.DATE else text.cast(dtype)
    value = coalesce(csv_text.parse_value(text, dtype), fallback)
    return when(~text.isin(*csv_text.MISSING_MARKERS), value)


def conform_to_schema(rows: DataFrame, table_name: str) -> DataFrame:
    """Select and cast the columns of ``rows`` to match the input schema for ``table_name``.

    Missing quantity and stockout columns default to 0, and other missing columns to null. Existing
    nulls are preserved. Stockout flags may be booleans or numbers, dates may be timestamps (read in
    UTC), and any value may be a string in the CSV upload format. Unparseable strings raise errors.
    """
    target_schema = schemas.INPUT_SCHEMAS[table_name]
    source_types = {
        name: dtype for name, dtype in rows.dtypes if name in target_schema.names
    }
    columns = []
    for field in target_schema:
        name, dtype = field.name, field.dataType
        value = (
            col(name)
            if name in source_types
            else lit(MISSING_COLUMN_DEFAULTS.get(name))
        )
        if source_types.get(name) == "string" and dtype in csv_text.NON_TEXT_TYPES:
            value = _parse_string_column(name, dtype)
        elif source_types.get(name) == "timestamp" and dtype == schemas.DATE:
            value = utc_date(value)
        columns.append(value.cast(dtype).alias(name))
    return without_nan(rows.select(*source_types)).select(columns)


def find_lossy_conversions(rows: DataFrame, table_name: str) -> list[str]:
    """Describe the columns :func:`conform_to_schema` would fill in or truncate to integers."""
    target_schema = schemas.INPUT_SCHEMAS[table_name]
    source_types = dict(rows.dtypes)
    source_names = {name.strip().lower(): name for name in source_types}
    issues = [
        f"{name} is omitted"
        + (f", but {source_names[name]!r} is there" if name in source_names else "")
        for name in target_schema.names
        if name not in source_types
    ]
    integer_cols = [
        field.name
        for field in target_schema
        if field.dataType in (schemas.INT, schemas.LONG)
    ]
    if fractional_cols := [
        c
        for c in integer_cols
        if source_types.get(c, "").startswith(("double", "float", "decimal"))
    ]:
        counts = without_nan(rows.select(fractional_cols)).agg(
            *(count_if(col(c) % 1 != 0) for c in fractional_cols)
        )
        issues += [
            f"{name} has a fraction in {n} rows"
            for name, n in zip(fractional_cols, counts.first())
            if n
        ]
    return issues


def with_calendar_columns(rows: DataFrame) -> DataFrame:
    """Cast ``month`` to a date and add its ``year``, ``month_num`` and ``quarter``."""
    day = col("month").cast("date")
    return rows.withColumns(
        {
            "month": day,
            "year": year(day),
            "month_num": month(day),
            "quarter": quarter(day),
        }
    )


def with_stock_measures(records: DataFrame) -> DataFrame:
    """Add ``fill_rate`` and ``days_of_stock``, both derived from the record's own columns."""
    days = stock.days_of_stock(col("stock_end"), col("consumption"))
    return records.withColumns(
        {"fill_rate": stock.record_fill_rate(), "days_of_stock": days}
    )


def enrich(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame | None = None,
    join_products: Callable[[DataFrame, DataFrame], DataFrame] = with_products,
) -> DataFrame:
    """Add dimension attributes, calendar fields and stock measures to every record.

    No record is dropped, merged or repaired. Omit ``districts`` to skip that join when no district
    attribute is needed. ``join_products`` determines how the rows are partitioned.
    """
    joined = join_products(records, products)
    if districts is not None:
        joined = with_districts(joined, districts)
    value = stock.consumption_value(col("consumption"), col("unit_cost_fcfa"))
    enriched = with_stock_measures(with_calendar_columns(without_nan(joined)))
    return enriched.withColumn("consumption_value", value)


def with_calendar_month_key(records: DataFrame) -> DataFrame:
    """Drop records with a null product, district or month, and truncate dates to the month."""
    return by_calendar_month(records.dropna(subset=RECORD_KEY))


def collapse_by_key(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Aggregate to one row per key, with ``n_rows`` and a flag for whether all rows ``agree``.

    The other columns hold the shared values and are only meaningful if the rows agree, that is, if
    min equals max for every column and for the null bitmask. This takes one shuffle of fixed-size
    partial aggregates, whereas a distinct count would take two.
    """
    value_cols = [name for name in rows.columns if name not in key_cols]
    null_mask_sql = " + ".join(
        f"if({name} IS NULL, {2**i}, 0)" for i, name in enumerate(value_cols)
    )
    all_equal_sql = " AND ".join(
        f"min({name}) <=> max({name})" for name in [*value_cols, "null_pattern"]
    )
    return (
        without_nan(rows)
        .withColumn("null_pattern", expr(null_mask_sql))
        .groupBy(key_cols)
        .agg(
            *(F.min(name).alias(name) for name in value_cols),
            count("*").alias("n_rows"),
            expr(all_equal_sql).alias("agree"),
        )
    )


def _drop_conflicts(records: DataFrame) -> DataFrame:
    return collapse_by_key(records, RECORD_KEY).where("agree").drop("n_rows", "agree")


def _drop_conflicts_sort_based(records: DataFrame) -> DataFrame:
    """Deduplicate like :func:`_drop_conflicts`, but with a sort-based aggregation.

    This suits nearly unique keys, where hash tables would be larger than the records themselves.
    Taking the min and max of whole records needs one sort by key, which windows over a pair reuse.
    """
    values = struct(RECORD_VALUE_COLUMNS)
    return (
        without_nan(records)
        .groupBy(RECORD_KEY)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
        .where(col("least") == col("greatest"))
        .select(*RECORD_KEY, "least.*")
    )


def deduplicate_records(
    records: DataFrame, partition_cols: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Deduplicate to one record per product-district pair and calendar month.

    Exact duplicates are collapsed. Keys with conflicting records are dropped, since there is no way
    to tell which is correct. Each pair then has at most one row per month, so windows over a pair
    are bounded by the number of months however skewed the input is.

    Keys are nearly unique, so only hot products are deduplicated before the shuffle. The shuffle
    distributes rows by ``partition_cols`` into partitions of bounded size, so downstream windows
    and aggregations by pair need no further shuffle.
    """
    keyed = with_calendar_month_key(records.select(schemas.RECORDS_SCHEMA.names))
    n_records = records.count()
    if (is_hot := hot_product_condition(records, n_records)) is not None:
        keyed = keyed.where(~is_hot).unionByName(_drop_conflicts(keyed.where(is_hot)))
    n_partitions = estimate_num_partitions(records.sparkSession, n_records)
    return _drop_conflicts_sort_based(keyed.repartition(n_partitions, *partition_cols))


def deduplicate_and_join_dimensions(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Apply :func:`deduplicate_records` and inner join the district and product attributes.

    By the time products are joined, each has at most one row per known district and month. No hot
    keys remain, so deduplication, this plain join and the windows over a pair share one shuffle.
    """
    deduplicated = deduplicate_records(
        with_districts(records, districts, "left_semi"), ["product_id"]
    )
    return with_districts(deduplicated, districts, "inner").join(products, "product_id")

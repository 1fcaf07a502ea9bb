"""Stock record cleaning: ids, dates, invalid quantities, duplicates and inconsistent balances."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from stocklens import schemas
from stocklens.functions import stock
from stocklens.functions.aggregates import total
from stocklens.operators.joins import lookup
from stocklens.operators.months import by_calendar_month
from stocklens.operators.quality import normalise_id, count_null_cells
from stocklens.operators.records import without_nan
from stocklens.operators.tallies import hot_product_condition
from stocklens.schemas import (
    PAIR_KEY,
    QUANTITY_COLUMNS,
    RECORD_KEY,
    RECORD_VALUE_COLUMNS,
)
from stocklens.session import estimate_num_partitions

RECORD_COLUMNS = schemas.RECORDS_SCHEMA.names

# Holds the normalised product id. A DataFrame that has this column is partitioned by it.
PARTITION_KEY_COLUMN = "gathered_by"


def _with_canonical_id(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Replace ``key`` with its master id if the match is unambiguous, and add ``<key>_listed``."""
    id_lookup = master.groupBy(normalise_id(key).alias("folded")).agg(
        collect_set(key).alias("ids")
    )
    canonical_id = when(array_size("ids") == 1, get("ids", 0)).otherwise(col(key))
    if key == "product_id" and PARTITION_KEY_COLUMN in rows.columns:
        joined = rows.join(
            id_lookup, col(PARTITION_KEY_COLUMN) == col("folded"), "left"
        )
    else:
        joined = lookup(
            rows.withColumn("folded", normalise_id(key)), id_lookup, "folded"
        )
    return (
        joined.withColumn(key, canonical_id)
        .withColumn(f"{key}_listed", array_contains("ids", col(key)).eqNullSafe(True))
        .drop("folded", "ids")
    )


def _is_changed(name: str) -> Column:
    return ~col(name).eqNullSafe(col(f"original.{name}"))


def standardise_records(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Standardise ids and dates, null out negative quantities and NaN, then deduplicate.

    Each output row has its source row count ``n_rows``, the ``original`` source row that needed
    the fewest changes, and a rejection ``reason`` if it is invalid.
    """
    columns = (
        [PARTITION_KEY_COLUMN, *RECORD_COLUMNS]
        if PARTITION_KEY_COLUMN in records.columns
        else RECORD_COLUMNS
    )
    cleaned = (
        records.select(*columns, struct(RECORD_COLUMNS).alias("original"))
        .transform(_with_canonical_id, products, "product_id")
        .transform(_with_canonical_id, districts, "district_id")
        .transform(by_calendar_month)
        .transform(without_nan)
        .withColumns(
            {name: when(col(name) >= 0, col(name)) for name in QUANTITY_COLUMNS}
        )
    )
    n_changes = sum(_is_changed(name).cast("int") for name in RECORD_COLUMNS)
    closest_original = F.min(struct(n_changes, "original"))["original"].alias(
        "original"
    )
    rejection_reasons = [when(isnull(name), f"missing {name}") for name in RECORD_KEY]
    rejection_reasons += [
        when(~col(f"{key}_listed"), f"unlisted {key}") for key in PAIR_KEY
    ]
    return cleaned.groupBy(*columns, coalesce(*rejection_reasons).alias("reason")).agg(
        count("*").alias("n_rows"), closest_original
    )


def reject_conflicts(standardised: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on all conflicting versions of a key, as none is authoritative."""
    has_conflict = col("count") > 1
    if PARTITION_KEY_COLUMN in standardised.columns:
        key_window = Window.partitionBy(PARTITION_KEY_COLUMN, *RECORD_KEY)
        counted = standardised.withColumn("count", count("*").over(key_window))
    else:
        conflicting_keys = standardised.groupBy(RECORD_KEY).count().where(has_conflict)
        counted = lookup(standardised, conflicting_keys, RECORD_KEY)
    reason = coalesce("reason", when(has_conflict, "conflicting versions"))
    return counted.withColumn("reason", reason).drop("count")


def standardise_and_reject_conflicts(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Run :func:`standardise_records` and :func:`reject_conflicts`, shuffling most records once.

    Potential duplicates and conflicting versions share a normalised product id, so partitioning
    by it keeps both steps partition-local. Hot products skip this repartition to avoid skew: each
    step shuffles their rows in a way that can be split across tasks.
    """

    def validate(rows: DataFrame) -> DataFrame:
        return reject_conflicts(standardise_records(rows, products, districts)).drop(
            PARTITION_KEY_COLUMN
        )

    rows = records.withColumn(PARTITION_KEY_COLUMN, normalise_id("product_id"))
    n_records = records.count()
    n_partitions = estimate_num_partitions(records.sparkSession, n_records)
    if (is_hot := hot_product_condition(rows, n_records, PARTITION_KEY_COLUMN)) is None:
        return validate(rows.repartition(n_partitions, PARTITION_KEY_COLUMN))
    regular_rows = rows.where(~is_hot).repartition(n_partitions, PARTITION_KEY_COLUMN)
    hot_rows = rows.where(is_hot).drop(PARTITION_KEY_COLUMN)
    return validate(regular_rows).unionByName(validate(hot_rows))


def repair_stock_balance(records: DataFrame) -> DataFrame:
    """Repair the stock balance and stockout flag where possible, and add ``rebalanced``.

    Closing stock is derived from the other three quantities. If just one of those is null, it is
    imputed only when closing stock is positive, because a closing stock of 0 hides unmet demand.
    """
    consumed, opening, received, closing = map(col, QUANTITY_COLUMNS)
    implied = {
        "consumption": opening + received - closing,
        "stock_beginning": closing + consumed - received,
        "orders_received": closing + consumed - opening,
    }
    balanced = {
        name: coalesce(name, when((closing > 0) & (value >= 0), value))
        for name, value in implied.items()
    }
    has_all_inputs = count_null_cells(list(implied)) == 0
    balanced["stock_end"] = when(
        has_all_inputs, stock.stock_end(opening, received, consumed)
    ).otherwise(closing)
    return (
        records.withColumn("reported", struct(RECORD_VALUE_COLUMNS))
        .withColumns(balanced)
        .withColumn("stockout", coalesce(stock.stockout_flag(closing), "stockout"))
        .withColumn("rebalanced", struct(RECORD_VALUE_COLUMNS) != col("reported"))
        .drop("reported")
    )


def change_log(repaired: DataFrame) -> DataFrame:
    """Return one row per record and column changed from ``original``, with values as strings."""

    def build_change_entry(name: str) -> Column:
        old, new = (col(source).cast("string") for source in (f"original.{name}", name))
        fields = (
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        return when(_is_changed(name), struct(*fields))

    return repaired.select(
        *RECORD_KEY,
        inline(array_compact(array(*map(build_change_entry, RECORD_COLUMNS)))),
    )


def reconcile_row_counts(validated: DataFrame) -> DataFrame:
    """Return one row reconciling the input count with the kept, rejected and duplicate counts."""
    return validated.agg(
        total("n_rows").alias("n_input"),
        count_if(isnull("reason")).alias("n_kept"),
        count("reason").alias("n_rejected"),
        total(col("n_rows") - 1).alias("n_copies"),
    )

"""Data quality checks that report violations without dropping or repairing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    lit,
    lower,
    pmod,
    shiftright,
    trim,
    when,
    zeroifnull,
)

from stocklens import schemas
from stocklens.functions import stock
from stocklens.functions.aggregates import total
from stocklens.functions.dates import month_index
from stocklens.functions.series import previous_month_value, series_window
from stocklens.operators.joins import lookup, find_orphans, with_listed_flag
from stocklens.operators.months import by_calendar_month
from stocklens.operators.records import deduplicate_records, without_nan
from stocklens.schemas import PAIR_KEY, RECORD_KEY


def count_null_cells(columns: list[str]) -> Column:
    """Count how many of ``columns`` are null in each row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in columns))


def unpivot_check_counts(counts: DataFrame) -> DataFrame:
    """Unpivot one row of counts into one row per check: ``check_name, violations, passed``."""
    results = counts.unpivot([], counts.columns, "check_name", "violations")
    return results.withColumn("passed", col("violations") == 0)


def record_violations() -> dict[str, Column]:
    """Return row-level violation counts, excluding duplicates. NaN must already be set to null."""
    negative_flag = when(col("consumption") < 0, 1).otherwise(0)
    return {
        "negative_rows": negative_flag,
        "missing_cells": count_null_cells(schemas.RECORDS_SCHEMA.names),
    }


def enriched_violations() -> dict[str, Column]:
    """Return :func:`record_violations` for enriched records, also counting null attributes."""
    joined_schema = schemas.schema(
        schemas.RECORDS_SCHEMA, schemas.PRODUCTS_SCHEMA, schemas.DISTRICTS_SCHEMA
    )
    return record_violations() | {
        "missing_cells": count_null_cells(joined_schema.names)
    }


def _violations_per_key(records: DataFrame) -> DataFrame:
    aggs = (F.sum(expr).alias(name) for name, expr in record_violations().items())
    per_key = (
        without_nan(records).groupBy(RECORD_KEY).agg(count("*").alias("n_rows"), *aggs)
    )
    return per_key.withColumn("duplicate_rows", col("n_rows") - 1)


def _count_missing_attributes(dimension: DataFrame, key: str) -> DataFrame:
    """Count the missing attributes of each id in a dimension table."""
    null_counts = without_nan(dimension).select(
        lit(key), key, count_null_cells(dimension.drop(key).columns)
    )
    return null_counts.toDF("id_column", "id", "gaps").dropna()


def validation_report(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count negative consumption, missing cells and duplicate keys in the joined table.

    Keys are nearly unique, so grouping by them would barely reduce the data. Instead, months are
    encoded in a bitmap per pair and day of the month, and the set bits give the distinct key count.
    """
    index = month_index("month")
    bitmap_key = shiftright(index, 6).alias("word"), dayofmonth("month").alias("day")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(zeroifnull(index), 64)
    )
    aggs = {name: F.sum(expr) for name, expr in record_violations().items()}
    aggs |= {"n_rows": count("*"), "n_keys": bit_count(bit_or(bitmask))}
    per_id = (
        without_nan(records)
        .groupBy(*PAIR_KEY, *bitmap_key)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .unpivot(list(aggs), PAIR_KEY, "id_column", "id")
    )
    return validation_report_from_aggregates(
        _derive_joined_aggregates(per_id, products, districts)
    )


def _derive_joined_aggregates(
    aggregates: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Derive the joined table's aggregates from ones that count each record under both its ids.

    The input has ``id_column``, ``id``, ``n_rows`` and sums of :func:`record_violations`; district
    rows also have ``n_keys``. The joined table is never materialised: each id's missing attribute
    count is multiplied by its record count.
    """
    metric_cols = ["n_rows", "n_keys", *record_violations()]
    per_id = aggregates.groupBy("id_column", "id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    null_counts = _count_missing_attributes(products, "product_id").union(
        _count_missing_attributes(districts, "district_id")
    )
    is_product = col("id_column") == "product_id"
    n_attributes = (
        when(is_product, len(products.columns)).otherwise(len(districts.columns)) - 1
    )
    adjusted_metrics = {
        name: when(~is_product, col(name)).otherwise(0) for name in metric_cols
    }
    adjusted_metrics["missing_cells"] += col("n_rows") * coalesce("gaps", n_attributes)
    return lookup(per_id, null_counts, ["id_column", "id"]).withColumns(
        adjusted_metrics
    )


def validation_report_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build the :func:`validation_report` from aggregates that count each joined record once.

    The input has ``n_rows``, ``n_keys`` and sums of :func:`enriched_violations`.
    """
    return unpivot_check_counts(
        aggregates.agg(
            total("negative_rows").alias("negative_consumption"),
            total("missing_cells").alias("missing_cells"),
            (total("n_rows") - total("n_keys")).alias("duplicate_keys"),
        )
    )


def district_quality_scorecard(records: DataFrame, products: DataFrame) -> DataFrame:
    """Count violations per district id and calendar month, to show who sends bad records."""
    metric_cols = ["n_rows", "negative_rows", "missing_cells", "duplicate_rows"]
    unlisted_count = total(when(~col("listed"), col("n_rows"))).alias(
        "unlisted_product_rows"
    )
    per_key = with_listed_flag(
        _violations_per_key(records), products, "product_id", "listed"
    )
    return (
        by_calendar_month(per_key)
        .groupBy("district_id", "month")
        .agg(*(F.sum(name).alias(name) for name in metric_cols), unlisted_count)
    )


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the keys that occur more than once. ``n_versions`` is 1 for exact duplicates."""
    return (
        without_nan(records)
        .groupBy(schemas.RECORDS_SCHEMA.names)
        .count()
        .groupBy(RECORD_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("consumption").alias("min_consumption"),
            F.max("consumption").alias("max_consumption"),
        )
        .where(col("n_rows") > 1)
    )


def orphan_rows(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return records with an unknown id, once per dimension table they are ``missing_from``."""

    def label_orphans(table_name: str, dimension: DataFrame, key: str) -> DataFrame:
        return find_orphans(records, dimension, key).select(
            lit(table_name).alias("missing_from"), "*"
        )

    product_orphans = label_orphans("products", products, "product_id")
    return without_nan(
        product_orphans.union(label_orphans("districts", districts, "district_id"))
    )


def normalise_id(key: str) -> Column:
    """Trim and lowercase an id to remove data entry differences."""
    return lower(trim(key))


def unlisted_id_matches(
    records: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Return each unknown id with its row count, total consumption and suggested match.

    A match is suggested if exactly one id in ``dimension`` differs only in case or outer spaces.
    """
    normalised_id = normalise_id(key)
    unique_match = when(count("*") == 1, F.min(key)).alias("probably_means")
    candidates = dimension.groupBy(normalised_id.alias("folded")).agg(unique_match)
    unmatched_ids = (
        records.dropna(subset=key)
        .groupBy(key)
        .agg(
            count("*").alias("n_rows"), total("consumption").alias("total_consumption")
        )
        .join(dimension, key, "left_anti")
        .withColumn("folded", normalised_id)
        .withColumnRenamed(key, "unlisted_id")
    )
    matches = lookup(unmatched_ids, candidates, "folded").drop("folded")
    return matches.select(lit(key).alias("id_column"), "*")


def upload_reconciliation(uploaded: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the keys of ``uploaded`` records against stored records, per district and month.

    A key agrees if all its uploaded versions are already stored, is new if it has no stored record,
    and differs otherwise. Rows with an incomplete key cannot be compared and are skipped.
    """
    columns = schemas.RECORDS_SCHEMA.names
    incoming = uploaded.dropna(subset=RECORD_KEY).select(
        *columns, lit(True).alias("sent")
    )
    existing = records.where(col("month") >= incoming.agg(F.min("month")).scalar())
    is_new = ~col("is_stored")
    differs = col("has_unstored_version")
    return (
        without_nan(incoming.union(existing.select(*columns, lit(False))))
        .groupBy(columns)
        .agg(bool_or("sent").alias("is_sent"), bool_or(~col("sent")).alias("is_stored"))
        .groupBy(RECORD_KEY)
        .agg(
            bool_or("is_sent").alias("is_sent"),
            bool_or("is_stored").alias("is_stored"),
            bool_or(~col("is_stored")).alias("has_unstored_version"),
        )
        .where("is_sent")
        .groupBy("district_id", "month")
        .agg(
            count("*").alias("n_keys"),
            count_if(~differs).alias("n_agreeing"),
            count_if(differs & ~is_new).alias("n_differing"),
            count_if(is_new).alias("n_new"),
        )
    )


def stock_balance_audit(records: DataFrame) -> DataFrame:
    """Return records whose closing stock or stockout flag is inconsistent with their balance."""
    balance_cols = (col("stock_beginning"), col("orders_received"), col("consumption"))
    expected = col("expected_stock_end")
    wrong_stock = ~col("stock_end").eqNullSafe(expected)
    wrong_flag = ~col("stockout").eqNullSafe(col("expected_stockout"))
    mismatch = (
        when(~wrong_flag, "stock_end").when(~wrong_stock, "stockout").otherwise("both")
    )
    return (
        records.withColumn("expected_stock_end", stock.stock_end(*balance_cols))
        .withColumn("expected_stockout", stock.stockout_flag(expected))
        .where(expected.isNotNull() & (wrong_stock | wrong_flag))
        .select(
            *RECORD_KEY,
            "stock_end",
            "expected_stock_end",
            "stockout",
            "expected_stockout",
        )
        .withColumn("mismatch", mismatch)
    )


def dataset_profile(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row with each table's row count, the overall stockout rate and the month range."""
    return records.agg(
        count("*").alias("n_rows"),
        avg("stockout").alias("stockout_rate"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ).select(
        products.agg(count("*")).scalar().alias("n_products"),
        districts.agg(count("*")).scalar().alias("n_districts"),
        "*",
    )


def opening_stock_breaks(records: DataFrame) -> DataFrame:
    """Return records whose opening stock differs from the pair's closing stock a month earlier.

    Records are deduplicated first. A negative ``difference`` is stock unaccounted for between the
    two reports.
    """
    previous_stock_end = previous_month_value(
        col("stock_end"), series_window(*PAIR_KEY)
    ).alias("previous_stock_end")
    return (
        deduplicate_records(records)
        .select(*RECORD_KEY, "stock_beginning", previous_stock_end)
        .withColumn("difference", col("stock_beginning") - col("previous_stock_end"))
        .where(col("difference") != 0)
    )

"""Joins from stock records to dimension tables and other lookup tables.

No table is broadcast unconditionally. The product table grows with the data, so Spark broadcasts a
dimension only while it is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialised table's JSON size is small, else sort-merge."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return table.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` keyed by ``on``.

    The join is null-safe and preserves the column order of ``rows``.

    Adaptive query execution splits a skewed key across tasks only if the join does not share its
    shuffle with an upstream or downstream aggregation. Null-safe equality hashes the keys
    differently, so this join never shares one and can always be split.
    """
    key_aliases = {
        key: f"_{key}_in_table" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _join_master(rows: DataFrame, master: DataFrame, key: str, how: str) -> DataFrame:
    return lookup(rows, master.dropna(subset=key), key, how)


def with_products(rows: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Add product attributes. By default, unmatched rows are kept with null attributes."""
    return _join_master(rows, products, "product_id", how)


def with_districts(
    rows: DataFrame, districts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add district attributes. By default, unmatched rows are kept with null attributes."""
    return _join_master(rows, districts, "district_id", how)


def inner_join_dimensions(
    rows: DataFrame, products: DataFrame, districts: DataFrame | None = None
) -> DataFrame:
    """Inner join ``rows`` to ``products`` and, if given, to ``districts``."""
    matched = with_products(rows, products, "inner")
    return matched if districts is None else with_districts(matched, districts, "inner")


def with_listed_flag(
    rows: DataFrame, master: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add ``flag``: whether the row's ``key`` exists in ``master``, or null if the key is null."""
    master_keys = master.select(key, lit(True).alias(flag)).dropna().distinct()
    return lookup(rows, master_keys, key).withColumn(
        flag, when(isnotnull(key), isnotnull(flag))
    )


def find_orphans(rows: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is missing from ``master``, excluding null keys."""
    return (
        with_listed_flag(rows, master, key, "_listed")
        .where(~col("_listed"))
        .drop("_listed")
    )

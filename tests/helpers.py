"""Helpers for building test data and comparing results."""

import math
import re
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocklens import schemas

STREAM_START_TIME = datetime(2026, 1, 10, tzinfo=UTC)


def month(index: int) -> date:
    """Return the first day of the month ``index`` months after January 2023."""
    return date(2023 + index // 12, index % 12 + 1, 1)


def make_record(
    product="P1", district="D1", at=0, used=100, begin=150, received=50, **overrides
) -> dict:
    """Build a record, deriving closing stock and the stockout flag unless they are overridden."""
    closing_stock = max(0, (begin or 0) + (received or 0) - (used or 0))
    return {
        "product_id": product,
        "district_id": district,
        "month": month(at) if isinstance(at, int) else at,
        "consumption": used,
        "stock_beginning": begin,
        "orders_received": received,
        "stock_end": closing_stock,
        "stockout": int(closing_stock == 0),
        "rainfall_mm": 10.0,
    } | overrides


def make_report(report_id: int, hour: int, *args, **kwargs) -> dict:
    """Build a report using :func:`make_record`, issued ``hour`` hours after the stream starts."""
    reported_at = STREAM_START_TIME + timedelta(hours=hour)
    return {"report_id": report_id, "reported_at": reported_at} | make_record(
        *args, **kwargs
    )


def make_product(product_id="P1", **overrides) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "category": "Antiparasitaire",
        "unit_cost_fcfa": 10,
        "lead_time_days": 30,
        "shelf_life_months": 12,
        "criticality": "Vital",
    } | overrides


def make_district(district_id="D1", **overrides) -> dict:
    defaults = {"name": f"District {district_id}", "pop": 1000, "lat": 12.0, "lon": 1.0}
    return {"district_id": district_id} | defaults | overrides


def make_upload(file_id: int, content: str | None, hour: int = 0) -> dict:
    uploaded_at = STREAM_START_TIME + timedelta(hours=hour)
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "uploaded_at": uploaded_at,
        "content": content,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema=schemas.RECORDS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Temporarily override the Spark session configuration."""
    original_config = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | datetime)
    ]
    timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
    rounded_floats = [round(value, 5) for value in row if isinstance(value, float)]
    return exact_values, timestamps, [value is None for value in row], rounded_floats


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows_equal(
    actual, expected, ordered: bool = False, tolerance: float = 1e-9
) -> None:
    """Assert that rows match, tolerating floating-point differences due to summation order."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Run a query and count the shuffle exchanges in its final physical plan."""
    return len(
        re.findall(r"\bExchange ", get_executed_plan(df).partition("Initial Plan")[0])
    )

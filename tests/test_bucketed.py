"""Tests for bucketed tables: shuffle-free joins, bucket pruning and row group skipping."""

import duckdb
import pytest
from pyspark.sql.functions import col, format_string

from stocklens.queries import loading
from stocklens.sources.bucketed import read_bucketed, write_bucketed
from tests.helpers import get_executed_plan, settings


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def even_ids(spark):
    id_cols = [
        format_string(f"{name}%05d", col("id") * 2).alias(name)
        for name in ("key", "name")
    ]
    return spark.range(20_000).select(id_cols)


def test_bucketed_join_and_aggregation_avoid_shuffle(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(loading.store_by_product(spark, small_dir))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_lookups_use_bucket_pruning_and_bloom_filters(spark, even_ids, tmp_path):
    bloom_df = write_bucketed(even_ids, f"{tmp_path}/with", "key", 8, ["name"])
    no_bloom_df = write_bucketed(even_ids, f"{tmp_path}/without", "key", 8)
    assert bloom_df.where("key = 'key20000'").count() == 1
    assert 0 < count_scanned_rows(bloom_df.where("key = 'key20000'")) < 20_000 / 6
    assert count_scanned_rows(bloom_df.where("name = 'name20001'")) == 0
    assert count_scanned_rows(no_bloom_df.where("name = 'name20001'")) == 20_000
    bloom_size_sql = f"SELECT max(bloom_filter_length) FROM parquet_metadata('{tmp_path}/with/*.parquet')"
    assert 0 < duckdb.sql(bloom_size_sql).fetchall()[0][0] < 100_000


def test_reads_bucketed_table_without_catalog_entry(spark, even_ids, tmp_path):
    path = f"{tmp_path}/it's here"
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, path, even_ids.schema)
    for n_buckets in (2, 4, 4):
        write_bucketed(even_ids.limit(100 * n_buckets), path, "key", n_buckets)
    for table in spark.sql("SHOW TABLES LIKE 'stocklens_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    counts = read_bucketed(spark, path, even_ids.schema).groupBy("key").count()
    assert "Exchange" not in get_executed_plan(counts) and counts.count() == 400

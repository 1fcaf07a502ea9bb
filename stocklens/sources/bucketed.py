"""Bucketed tables for efficient joins, aggregations and lookups on a single key.

Spark's native bucketing hashes each key to a fixed bucket, so joining tables with the same bucket
count needs no shuffle and a point lookup scans one bucket. Rows are sorted by key within each
bucket file, and Parquet Bloom filters skip row groups whose min/max range covers a value that they
do not contain.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.types import StructType

from stocklens.session import get_cpu_parallelism
from stocklens.sources import files

ROWS_PER_BUCKET = 20_000_000
# Written last, so it also serves as the table's commit marker.
BUCKETS_MARKER = "_BUCKETS_"


def estimate_num_buckets(df: DataFrame) -> int:
    """Return a power-of-two bucket count that keeps buckets small, with at least one per core."""
    min_buckets = max(
        df.count() // ROWS_PER_BUCKET + 1, get_cpu_parallelism(df.sparkSession)
    )
    return 1 << (min_buckets - 1).bit_length()


def _build_table_name(path: str, num_buckets: int) -> str:
    return f"stocklens_{sha256(path.encode()).hexdigest()[:24]}_{num_buckets}"


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    bloom_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the bucketed table at ``path`` and read it back.

    Bloom filters are enabled for ``key`` and ``bloom_columns``.

    A skewed bucket is written by several tasks, but a join or aggregation reads it in a single task
    (with bounded memory). Set ``spark.sql.sources.bucketing.enabled=false`` to split the read.
    """
    spark = df.sparkSession
    path = files.qualify_path(df.sparkSession, path)
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in (key, *bloom_columns)
    }
    bloom_options["parquet.bloom.filter.adaptive.enabled"] = True
    with_bucket_id_df = df.withColumn("_bucket", pmod(F.hash(key), num_buckets))
    rebalanced_df = with_bucket_id_df.hint("rebalance", "_bucket").drop("_bucket")
    writer = rebalanced_df.write.bucketBy(num_buckets, key).sortBy(key)
    writer.saveAsTable(
        _build_table_name(path, num_buckets),
        "parquet",
        "overwrite",
        path=path,
        **bloom_options,
    )
    files.touch(spark, f"{path}/{BUCKETS_MARKER}{num_buckets}_{key}")
    return read_bucketed(spark, path, df.schema)


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a bucketed table, registering it in the session catalog if needed."""
    path = files.qualify_path(spark, path)
    if not (markers := files.list_entry_names(spark, path, BUCKETS_MARKER)):
        raise FileNotFoundError(f"there is no complete bucketed table at {path}")
    num_buckets, key = markers[0].removeprefix(BUCKETS_MARKER).split("_", 1)
    table_name = _build_table_name(path, int(num_buckets))
    location = path.replace("'", r"\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)

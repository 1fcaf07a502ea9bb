"""Materialize intermediate results of long jobs to shared storage so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stocklens.sources.workspace import checkpointed, resolve_output_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    spark = rows.sparkSession
    output_dir = resolve_output_dir(spark, None)
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(output_dir, compression="zstd")
    return spark.read.schema(rows.schema).parquet(output_dir)


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Checkpoints stream very large rows that Parquet would buffer."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return checkpointed(rows.select("*"))

"""SparkSession configuration and helpers for running Spark actions."""

import math
import sys
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Sorting or grouping this many records with all their columns takes a few hundred megabytes.
ROWS_PER_TASK = 500_000

# These settings do not affect results; the jobs run in any session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one application per JVM, streaming and batch jobs can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each sort and aggregation in a task allocates at least one page, up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing ten years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None, overrides: dict | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("stocklens")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (overrides or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_cpu_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a CPU-bound stage with little data: at least one per core.

    Adaptive query execution (AQE) sizes partitions by bytes, so it would coalesce such a stage into
    too few tasks.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), num_cores)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partitions needed to process ``n_rows`` in memory, as a multiple of core count.

    AQE only coalesces the session's shuffle partitions, so their count must scale with the input.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(n_rows / ROWS_PER_TASK / num_cores))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in submission order.

    On the first failure, cancel the other actions' jobs and re-raise the exception.
    """
    sc = spark.sparkContext
    job_tag = f"stocklens-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable) -> object:
        sc.addJobTag(job_tag)
        return action()

    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inherit_job_group(run_with_job_tag), action)
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            _, pending = wait(pending, timeout=0.1)
    for future in done:
        future.result()
    return [future.result() for future in futures]

"""Base class and utilities for streaming jobs: file sources, checkpointing and batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stocklens.session import SHUFFLE_PARTITIONS_KEY, get_cpu_parallelism
from stocklens.sources import files

MAX_FILES_PER_BATCH = 1_000

# Keep state on disk instead of the JVM heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects some stateful operator chains as a watermark could drop rows. No job sets one.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file in bounded micro-batches.

    Spark can stream a single file only through a glob pattern, and by default it ignores files
    more than a week older than the latest one.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is nothing to stream at {folder}")
    parent, sep, name = folder.rstrip("/").rpartition("/")
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{sep}{{{name}}}")
    )


@contextmanager
def _apply_default_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for streaming jobs that update tables in ``folder`` after each micro-batch.

    No job sets a watermark, since corrections can arrive arbitrarily late. The checkpoint is also
    stored in ``folder``. Spark replays the uncommitted batch on restart, so :meth:`store` must be
    idempotent, even after a partial write.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream to write. Stateful jobs override this to add their aggregations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch from :meth:`changes` to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or run on a ``trigger_interval`` like ``"1 hour"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(stream_df).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        state_partition_config = {
            SHUFFLE_PARTITIONS_KEY: str(get_cpu_parallelism(self.spark))
        }
        with _apply_default_config(
            self.spark, STATE_STORE_CONFIG | state_partition_config
        ):
            return writer.foreachBatch(self.store).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

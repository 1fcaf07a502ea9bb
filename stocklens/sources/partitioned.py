"""Parquet tables with partition-level reads and overwrites."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stocklens.functions.dates import month_start, utc_date
from stocklens.operators.ordering import repartition_by_date_range
from stocklens.sources import files
from stocklens.sources.formats import (
    HIGH_COMPRESSION_CODEC,
    SUCCESS_MARKER_OPTIONS,
    create_empty_df,
    write_parquet,
)

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column name and the date or numeric expression that computes its value."""

    name: str
    value: Callable[[], Column]


BY_MONTH = PartitionSpec("calendar_month", lambda: month_start("month"))
BY_ISSUE_MONTH = PartitionSpec(
    "issue_month", lambda: month_start(utc_date("reported_at"))
)
BY_UPLOAD_MONTH = PartitionSpec(
    "upload_month", lambda: month_start(utc_date("uploaded_at"))
)


@dataclass(frozen=True)
class PartitionedTable:
    """A Hive-partitioned Parquet table readable by any tool. Concurrent writes are unsupported."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionSpec = BY_MONTH

    def folder(self, partition: object) -> str:
        """Return the directory path of a partition."""
        partition_value = NULL_PARTITION if partition is None else partition
        return f"{self.path}/{self.layout.name}={partition_value}"

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values, bounded by the date range or bucket count."""
        return [row[0] for row in df.select(self.layout.value()).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the full table, or only the given partitions without listing the others."""
        requested_paths = (
            [self.path] if partitions is None else map(self.folder, partitions)
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the table. Skip ``rebalance`` if the source has the same partition layout."""
        partitioned_df = self._gathered(df) if rebalance else self._with_partition(df)
        self._writer(partitioned_df, "static").parquet(self.path, mode="overwrite")

    def create_if_missing(self, df: DataFrame) -> None:
        """Write ``df`` as the initial load, unless one has already been committed."""
        if not files.is_committed(self.spark, self.path):
            self.overwrite(df)

    def append_new(
        self, df: DataFrame, join_key: str | list[str], partitions: list
    ) -> None:
        """Append rows whose ``join_key`` does not already exist in their target ``partitions``."""
        new_df = df.join(self.read(partitions).select(join_key), join_key, "left_anti")
        self._writer(self._gathered(new_df), "static").parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self._writer(self._gathered(df), "dynamic").parquet(self.path, mode="overwrite")

    def update(
        self, partitions: list, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite ``partitions`` by applying an idempotent ``transform`` to their rows.

        Spark deletes a partition before moving the new files in, so a failure in between would lose
        the only copy of the data. The output is therefore staged in a hidden directory first. If
        this update is interrupted, the next one finishes publishing it.
        """
        self.publish_staged()
        if not partitions:
            return
        self._staged.overwrite(transform(self.read(partitions)))
        self._log_step("staged")
        self.publish_staged()
        for partition in partitions:
            is_empty = not files.exists(self.spark, self._staged.folder(partition))
            if is_empty and files.exists(self.spark, self.folder(partition)):
                write_parquet(
                    create_empty_df(self.spark, self.schema), self.folder(partition)
                )

    @property
    def _staged(self) -> "PartitionedTable":
        return PartitionedTable(
            self.spark, f"{self.path}/_update/rows", self.schema, self.layout
        )

    def _steps_logged(self) -> int:
        return files.count_entries(self.spark, f"{self.path}/_update/log")

    def _log_step(self, step: str) -> None:
        files.touch(
            self.spark, f"{self.path}/_update/log/{self._steps_logged():08d}-{step}"
        )

    def publish_staged(self) -> None:
        """Publish any pending update. Log entries alternate between "staged" and "published"."""
        if self._steps_logged() % 2:
            staged_df = self._with_partition(self._staged.read())
            self._writer(staged_df, "dynamic").parquet(self.path, mode="overwrite")
            self._log_step("published")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self.schema.names, self.layout.value().alias(self.layout.name)
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, splitting skewed partitions across tasks."""
        return self._with_partition(df).hint("rebalance", self.layout.name)

    def _writer(
        self, df: DataFrame, overwrite_mode: str, *subpartition_cols: str
    ) -> DataFrameWriter:
        partition_cols = [self.layout.name, *subpartition_cols]
        # Cluster by district so that single-district lookups can skip unrelated Parquet pages.
        cluster_cols = ["district_id"] if "district_id" in self.schema.names else []
        sorted_df = df.sortWithinPartitions(*partition_cols, *cluster_cols)
        writer = sorted_df.write.partitionBy(partition_cols).option(
            "compression", HIGH_COMPRESSION_CODEC
        )
        return writer.options(
            partitionOverwriteMode=overwrite_mode, **SUCCESS_MARKER_OPTIONS
        )


class RecordTable(PartitionedTable):
    """Stock records partitioned by month, bulk loaded from a source that is cheap to pre-count."""

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing uses compressed size, which underestimates months with many duplicates.
        return repartition_by_date_range(self._with_partition(df), self.layout.name)

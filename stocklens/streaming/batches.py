"""A streaming sink that writes each micro-batch's changed rows to its own Parquet partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from stocklens import schemas
from stocklens.sources import files
from stocklens.sources.formats import create_empty_df, read_parquet, write_parquet


@dataclass(frozen=True)
class BatchOutputSink:
    """A sink that the stream never reads back, since all state is in Spark's state store."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting the output of any previous attempt."""
        write_parquet(df.to(self.schema), f"{self.path}/batch={batch_id}")

    def newest(self, key_cols: list[str]) -> DataFrame:
        """Return the latest row for each key by batch ID, ignoring any uncommitted batch."""
        batch_dirs = files.list_entry_names(self.spark, self.path, "batch=")
        if not batch_dirs:
            return create_empty_df(self.spark, self.schema)
        last_batch_id = max(int(name.removeprefix("batch=")) for name in batch_dirs)
        n_committed = last_batch_id + files.is_committed(
            self.spark, f"{self.path}/batch={last_batch_id}"
        )
        value_struct = struct(
            [name for name in self.schema.names if name not in key_cols]
        )
        return (
            read_parquet(
                self.spark, self.path, schemas.schema(self.schema, batch=schemas.LONG)
            )
            .where(col("batch") < n_committed)
            .groupBy(key_cols)
            .agg(max_by(value_struct, "batch").alias("newest"))
            .select(*key_cols, "newest.*")
        )

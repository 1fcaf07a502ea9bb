"""Reader for the input tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocklens.schemas import INPUT_SCHEMAS
from stocklens.sources.formats import read_parquet


@dataclass
class InputTables:
    """Lazy reader for input tables at ``<folder>/<table>.parquet`` (a file or directory)."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_parquet(self.spark, self.path(table), INPUT_SCHEMAS[table])

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def districts(self) -> DataFrame:
        return self.read("districts")

    @cached_property
    def records(self) -> DataFrame:
        return self.read("consumption_monthly")

    @cached_property
    def reports(self) -> DataFrame:
        return self.read("consumption_reports")

    @property
    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The star schema tables (records, products, districts), in operator argument order."""
        return self.records, self.products, self.districts

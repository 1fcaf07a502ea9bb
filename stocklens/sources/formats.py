"""Parquet and CSV readers and writers with explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Readers detect committed output by its _SUCCESS marker, so write it regardless of session config.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Quotes are escaped by doubling (RFC 4180), so backslashes are treated as literals.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With an empty nullValue, Spark reads both empty fields and quoted empty strings as null.
# A sentinel that never occurs in text (Unicode noncharacters) keeps the two distinct.
NULL_SENTINEL = "\ufdd0\ufdd1"

# Multiline CSV files are not splittable across tasks, so keep them small.
CSV_ROWS_PER_FILE = 250_000

FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# For tables rewritten by every build or incremental load; compresses better than Spark's default.
HIGH_COMPRESSION_CODEC = "zstd"


def _create_overwrite_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can treat as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet. Passing ``schema`` skips schema inference and sets the column order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Overwrite ``path`` with ``rows`` as Parquet, using the session's codec by default."""
    _create_overwrite_writer(rows, partition_by).parquet(path, compression=codec)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and read the result back."""
    write_parquet(rows, path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files against ``schema``, failing on a header mismatch or malformed value.

    Without a schema, column names come from the header and all values are read as strings.
    """
    strict_options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "columnPruning": False,
    }
    reader = spark.read.options(**CSV_OPTIONS, **strict_options)
    df = reader.csv(path, schema, multiLine=True, nullValue=NULL_SENTINEL)
    return df if schema is None else df.select(schema.names)


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), gzip: bool = False
) -> None:
    """Overwrite ``path`` with CSV files that round-trip losslessly through :func:`read_csv`."""
    writer = _create_overwrite_writer(rows, partition_by).options(
        **(FAST_GZIP_OPTIONS if gzip else {})
    )
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)

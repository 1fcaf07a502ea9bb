"""Helpers for running Arrow UDFs on text columns and adding results to DataFrames of any schema."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_type

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

STASH_PREFIX = "aside:"
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1024


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield slices of whole texts within both limits. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str,
) -> Column:
    """Apply ``batch_fn`` to about 1 MB of text at a time. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, MAX_SLICE_BYTES, MAX_SLICE_ROWS):
                yield batch_fn(texts[row_slice])

    return arrow_udf(process_batches, from_arrow_type(return_type))(sanitize_text(text))


class _PickleByValue:
    """Wrapper that unpickles to the model. A plain broadcast pickles classes by reference only."""

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size once per Python worker, for reuse across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def struct_array(schema: pa.StructType, **values) -> pa.StructArray:
    """Build an Arrow struct array from one array or list per field."""
    arrays = [pa.array(values[field.name], field.type) for field in schema]
    return pa.StructArray.from_arrays(arrays, fields=list(schema))


def list_array(lengths: Iterable[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def with_struct_fields(
    rows: DataFrame, struct_col: Column, schema: pa.StructType
) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns.

    Uses a generator expression so that the optimizer does not recompute the struct when filtering
    on one of its fields.
    """
    return rows.drop(*(field.name for field in schema)).select(
        "*", inline(array(struct_col))
    )


def stash_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add temporary columns, prefixing the existing ones to avoid name collisions."""
    return rows.select("*", *temp_cols.values()).toDF(
        *(STASH_PREFIX + c for c in rows.columns), *temp_cols
    )


def restore_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`stash_columns`, selecting the original columns followed by ``result_cols``."""
    names = [
        name.removeprefix(STASH_PREFIX)
        for name in rows.columns
        if name.startswith(STASH_PREFIX)
    ]
    passthrough_cols = [name for name in names if name.lower() not in result_cols]
    quoted_cols = [
        f"`{STASH_PREFIX}{name.replace('`', '``')}`" for name in passthrough_cols
    ]
    return rows.select(*quoted_cols, *result_cols).toDF(*passthrough_cols, *result_cols)


def literal_table(
    spark: SparkSession, rows: Iterable[tuple[str, ...]], *names: str
) -> DataFrame:
    """Build a small DataFrame from string literals, without requiring Python on the executors."""
    row = explode(lit([list(row) for row in rows]).cast("array<array<string>>"))
    output_cols = [col("cells")[index].alias(name) for index, name in enumerate(names)]
    return (
        spark.range(0, 1, numPartitions=1)
        .select(row.alias("cells"))
        .select(output_cols)
    )

"""Helpers for running NumPy code on Spark's Arrow batches, sliced to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.llm.arrays import slice_by_weight
from tarnflow.schemas import quoted

# The columns of one output batch, as NumPy arrays, Arrow arrays or lists.
Columns = Sequence[Any]

SLICE_BYTES = 2**20


def _estimate_value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.value_lengths().fill_null(0).to_numpy()
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    return np.zeros(len(column), np.int64)


def estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate each row's size from its string and binary byte lengths and list element counts."""
    return sum(map(_estimate_value_sizes, batch.columns), np.full(batch.num_rows, 8))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``limit`` per :func:`estimate_row_sizes`, or of one oversized row."""
    for batch in batches:
        for row_slice in slice_by_weight(estimate_row_sizes(batch), limit):
            yield batch[row_slice]


def as_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields sequences of columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the quoted column names of ``df`` that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [quoted(name) for name in df.columns if name.lower() not in excluded_lower]


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``inputs``.

    Existing columns with the same names are replaced. Pass-through columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, struct_arrays), limit
        ):
            columns = list(compute(*batch.columns))
            yield pa.RecordBatch.from_arrays(
                columns, schema=arrow_schema
            ).to_struct_array()

    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Wrapping the UDF in a generator blocks filter pushdown, so Spark never evaluates it twice.
    computed = F.inline(F.array(F.arrow_udf(run, output_schema)(input_struct)))
    return df.select(*columns_except(df, output_schema.names), computed)


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(quoted(name)).cast("string"))

"""Operators that select, rename and derive columns without a shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.functions.times import TIMESTAMP_PATTERN, date_parts, parse_timestamp
from tarnflow.schemas import quoted


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all ``columns`` (case-sensitive)."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising an error if any is missing, as that indicates source schema drift."""
    require_columns(df, columns)
    return df.drop(*columns)


def apply_mapping(df: DataFrame, mapping: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Select, rename and cast columns using ``(source, target, type)`` tuples.

    Other columns are dropped, and a value that cannot be cast becomes null.
    """
    casts = (
        f"try_cast({quoted(old)} AS {dtype}) AS {quoted(new)}"
        for old, new, dtype in mapping
    )
    return df.selectExpr(*casts)


def with_date_parts(
    df: DataFrame, name: str, pattern: str = TIMESTAMP_PATTERN, strict: bool = False
) -> DataFrame:
    """Add ``<name>_todate``, the column as ``timestamp_ntz``, and its year, month and day.

    A string column is parsed by :func:`parse_timestamp` with ``pattern`` and ``strict``.
    """
    if isinstance(df.schema[name].dataType, StringType):
        timestamp = parse_timestamp(F.col(name), pattern, strict)
    else:
        timestamp = F.col(name).cast("timestamp_ntz")
    parsed_name = f"{name}_todate"
    return df.withColumn(parsed_name, timestamp).withColumns(
        date_parts(F.col(parsed_name), name)
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines an expression into each filter that references it, so a document
    would be parsed repeatedly. The ``explode`` used here acts as a pushdown barrier.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

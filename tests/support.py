"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "INTEGER[]": "array<int>",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(root, scale_factor)


def to_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Missing fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(list(records), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error at execution time."""
    return df.repartition(2).where("rand() < 0 OR raise_error('made to fail') IS NULL")


def _sort_key(row: Sequence) -> str:
    return repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else value for value in row]
    )


def sorted_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order."""
    return sorted(map(tuple, records), key=_sort_key)


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame and sort its rows with :func:`sorted_rows`."""
    return sorted_rows(df.collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL query in DuckDB with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, data types and rows match the result of a DuckDB query."""
    expected = run_sql(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())

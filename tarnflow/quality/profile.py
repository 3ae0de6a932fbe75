"""Table and column profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all
from tarnflow.schemas import quoted
from tarnflow.session import create_local_dataframe

# Maps each data type to the value column used to profile it. Other types only get counts.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "tinyint": "number",
    "smallint": "number",
    "int": "number",
    "bigint": "number",
    "date": "time",
    "timestamp_ntz": "time",
}
_VALUE_COLUMN_TYPES = {
    "text": "string",
    "number": "bigint",
    "time": "timestamp_ntz",
    "other": "string",
}


def compute_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of each table."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and null count, scanning each table once."""
    reports = []
    for table, df in tables.items():
        non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
        counts = df.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        names, dtypes = (F.lit(list(values)) for values in zip(*df.dtypes, strict=True))
        reports.append(
            counts.select(
                "row_count", F.posexplode("filled").alias("index", "filled")
            ).select(
                F.lit(table).alias("table_name"),
                F.get(names, "index").alias("column_name"),
                (F.col("index") + 1).alias("ordinal"),
                F.get(dtypes, "index").alias("data_type"),
                "row_count",
                (F.col("row_count") - F.col("filled")).alias("null_count"),
            )
        )
    return union_all(reports)


def compute_value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` for each distinct value of every column in each table.

    Values are unpivoted into ``text``, ``number``, ``time`` or ``other`` according to their type.
    Grouping by value keeps the result evenly distributed even when a column is skewed.
    """

    def build_value_struct(name: str, dtype: str) -> Column:
        target_field = _VALUE_COLUMN_BY_TYPE.get(dtype, "other")
        value_fields = (
            F.expr(
                f"CAST({quoted(name) if field == target_field else 'NULL'} AS {field_type}) AS {field}"
            )
            for field, field_type in _VALUE_COLUMN_TYPES.items()
        )
        return F.struct(F.lit(name).alias("column_name"), *value_fields)

    unpivoted_df = union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.inline(
                F.array(*(build_value_struct(name, dtype) for name, dtype in df.dtypes))
            ),
        )
        for table, df in tables.items()
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("rows"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count, exact distinct count and type-specific min/max stats."""
    value_counts = compute_value_counts(tables)
    # A zero-count placeholder row per column keeps the columns of empty tables in the result.
    placeholder_df = create_local_dataframe(
        value_counts.sparkSession,
        [
            (table, name, dtype, 0)
            for table, df in tables.items()
            for name, dtype in df.dtypes
        ],
        "table_name string, column_name string, data_type string, rows bigint",
    )
    is_not_null = F.greatest(*map(F.isnotnull, _VALUE_COLUMN_TYPES))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_string = F.bool_or(F.col("data_type") == "string")
    return (
        union_all([value_counts, placeholder_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.when(is_string, count_rows_where(F.col("text") == "")).alias(
                "empty_count"
            ),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )

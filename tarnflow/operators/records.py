"""Parse JSON documents into typed rows using a declared or inferred schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions import values
from tarnflow.functions.documents import parse_records
from tarnflow.functions.text import is_full_match
from tarnflow.functions.times import DATE_OR_TIMESTAMP_PATTERN, parse_timestamp
from tarnflow.operators.columns import with_column_evaluated_once
from tarnflow.operators.sizing import repartition_if_small

# Field names eligible for timestamp inference.
TIME_FIELD_PATTERN = "(?s)date|datetime|modified|timestamp.*|.*_at|.*_time"


def with_parsed_records(
    documents: DataFrame, json_col: str, fields: Iterable[str] | None = None
) -> DataFrame:
    """Add a ``records`` column by parsing ``json_col`` with :func:`parse_records`."""
    return with_column_evaluated_once(
        repartition_if_small(documents),
        "records",
        parse_records(F.col(json_col), fields),
    )


def _cast_fields(record: Column, fields: Mapping[str, str]) -> dict[str, Column]:
    return {
        name: values.as_declared_type(record[name], dtype)
        for name, dtype in fields.items()
    }


def explode_typed_records(
    documents: DataFrame, records_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode the array of parsed records in ``records_col`` into one typed row per record.

    ``position`` is 1-based. A value that cannot be cast to its declared type becomes null, and its
    field is listed in ``bad_fields``.
    """
    other_cols = [name for name in documents.columns if name != records_col]
    record = F.col("_record")
    rows = documents.select(
        *other_cols, F.posexplode(records_col).alias("position", "_record")
    )
    typed = rows.withColumns(
        {"position": F.col("position") + 1, **_cast_fields(record, fields)}
    )
    bad_fields = (
        F.when(F.isnull(name) & record[name].isNotNull(), name)
        for name in sorted(fields)
    )
    return typed.withColumn("bad_fields", F.array_compact(F.array(*bad_fields))).drop(
        "_record"
    )


def as_inferred_type(value: Column, data_type: str) -> Column:
    """Cast a value to the type from :func:`infer_types`, which fits all values of its field."""
    return values.as_text(value).cast(data_type)


def infer_types(
    records: DataFrame,
    record_col: str,
    keys: Sequence[str],
    unless: Column | None = None,
) -> DataFrame:
    """Infer the narrowest type that fits all values, per group and field of the map ``record_col``.

    The result contains ``keys``, ``column_name``, ``data_type``, ``value_count`` (the non-null
    count) and ``ordinal`` (the field's earliest position in a record). Fields matching ``unless``,
    a predicate on ``keys`` and ``column_name``, are excluded.
    """
    entries = F.posexplode_outer(record_col).alias("ordinal", "column_name", "value")
    fields = records.select(*keys, entries).dropna(subset=["column_name"])
    if unless is not None:
        fields = fields.where(~unless)
    value = F.col("value")
    casts = {
        "timestamp_ntz": parse_timestamp(
            values.as_text(value), DATE_OR_TIMESTAMP_PATTERN
        ),
        "bigint": values.as_integer(value),
        "double": values.as_double(value),
        "boolean": values.as_boolean(value),
    }
    counts = fields.groupBy(*keys, "column_name").agg(
        F.count(value).alias("value_count"),
        F.min("ordinal").alias("ordinal"),
        *(F.count(cast_value).alias(dtype) for dtype, cast_value in casts.items()),
    )
    type_checks = {
        dtype: (F.col(dtype) == F.col("value_count")) & (F.col(dtype) > 0)
        for dtype in casts
    }
    type_checks["timestamp_ntz"] &= is_full_match(
        F.col("column_name"), TIME_FIELD_PATTERN
    )
    data_type = F.coalesce(
        *(F.when(check, dtype) for dtype, check in type_checks.items()), F.lit("string")
    )
    return counts.select(
        *keys, "column_name", data_type.alias("data_type"), "value_count", "ordinal"
    )

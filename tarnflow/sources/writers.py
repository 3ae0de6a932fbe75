"""Batch writers. Parquet is always Snappy-compressed, and JSON is always one record per line."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tarnflow.schemas import quoted
from tarnflow.sources import filesystem
from tarnflow.sources.publish import (
    new_job_staging_path,
    publish,
    publish_partitions,
    repair,
    new_staging_path,
)
from tarnflow.sources.readers import read_files

_log = logging.getLogger(__name__)

# Exceptions raised by storage or Spark job failures.
WRITE_ERRORS = (OSError, Py4JJavaError, PySparkException)

# A hook that a job applies to its output just before writing, e.g. to enforce assertions.
BeforeWrite = Callable[[DataFrame], DataFrame]

_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class WriteReport:
    """The result of a write: whether the table was replaced, and the number of rows written."""

    replaced: bool
    rows: int


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is; the no-op :data:`BeforeWrite` hook."""
    return rows


def _build_writer(
    df: DataFrame, file_format: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    return (
        df.write.format(file_format)
        .options(**_OPTIONS[file_format])
        .partitionBy(*partition_by)
    )


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    allow_empty: bool = True,
) -> WriteReport:
    """Replace the table at ``path``. It is safe for ``df`` to read from the same table.

    The existing table is preserved if the write fails, or if ``df`` is empty and ``allow_empty``
    is false.
    """
    staged = new_staging_path(path)
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    _build_writer(observed_df, file_format, partition_by).save(staged)
    row_count = observation.get["rows"]
    should_replace = allow_empty or row_count > 0
    if should_replace:
        publish(df.sparkSession, staged)
    return WriteReport(should_replace, row_count)


def replace_tables(df: DataFrame, by: str, paths: Mapping[int, str]) -> None:
    """Replace several Parquet tables that share a schema in a single job.

    Column ``by`` holds each row's key in ``paths``. Every table must receive at least one row.
    """
    spark = df.sparkSession
    job_staging_path = new_job_staging_path(next(iter(paths.values())))
    _build_writer(df, "parquet", [by]).save(job_staging_path)
    for key, path in paths.items():
        staged = new_staging_path(path)
        filesystem.rename(spark, f"{job_staging_path}/{by}={key}", staged)
        publish(spark, staged)


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file using the same staged swap as for tables."""
    staged = new_staging_path(path)
    filesystem.write_text(spark, staged, text)
    publish(spark, staged)


def store(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the table at ``path`` and return a DataFrame that reads it back."""
    replace_table(df, path, file_format, partition_by)
    stored_df = read_files(df.sparkSession, path, file_format, df.schema)
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


def export_json(df: DataFrame, path: str) -> bool:
    """Replace a JSON dataset, keeping null fields, and return whether the export succeeded.

    A failure is logged and leaves the previous export in place.
    """
    try:
        return replace_table(df, path, "json").replaced
    except WRITE_ERRORS:
        _log.exception("Could not export to %s", path)
        return False


def write_split(
    df: DataFrame, path: str, condition: Column, names: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Write the rows matching ``condition`` and the remaining rows as two tables, and return both.

    The tables are the partitions ``<path>/verdict=<name>``. They are written in one pass and
    published together, so their union always equals the input.
    """
    verdict = F.when(condition, names[0]).otherwise(names[1])
    stored_df = store(df.withColumn("verdict", verdict), path, partition_by=["verdict"])
    matched, rest = (
        stored_df.where(F.col("verdict") == name).drop("verdict") for name in names
    )
    return matched, rest


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to a Parquet table."""
    repair(df.sparkSession, path, as_writer=True)
    _build_writer(df, "parquet", partition_by).mode("append").save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    if not partition_by:
        raise ValueError("Replacing partitions needs at least one partition column")
    staged = new_staging_path(path)
    _build_writer(df, "parquet", partition_by).save(staged)
    publish_partitions(df.sparkSession, staged)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows for writing: small partitions get one file, and large ones are split."""
    return df.hint("rebalance", *partition_by)

"""Utilities for registering Parquet directories as catalog tables."""

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tarnflow.schemas import quoted
from tarnflow.sources import filesystem

_MAX_NAME_LENGTH = 100


def table_name(layer: str, dataset: str) -> str:
    """Return ``<layer>_<dataset>``, sanitized for use as a catalog table name.

    Modified names get a hash suffix to avoid collisions, e.g. between ``Terms`` and ``terms``.
    """
    name = f"{layer}_{dataset}"
    sanitized = re.sub("[^a-z0-9_]", "_", name.lower())[:_MAX_NAME_LENGTH]
    return (
        name
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )


def qualified_table_name(database: str, table: str) -> str:
    """Return the quoted ``database.table`` identifier."""
    return f"{quoted(database)}.{quoted(table)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    escaped = (
        filesystem.qualify_path(spark, location)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{escaped}'")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    if_empty: StructType | None = None,
) -> None:
    """Register a Parquet directory as an external table.

    Uses the merged schema of the files, or ``if_empty`` if the directory is empty. An existing
    external table with the same name is recreated. An existing managed table raises
    ``ValueError``, because dropping it would delete its data.
    """
    name = qualified_table_name(database, table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    location = filesystem.qualify_path(spark, path)
    schema = (
        if_empty if if_empty and not filesystem.size_in_bytes(spark, path) else None
    )
    spark.catalog.createTable(name, location, "parquet", schema, mergeSchema="true")
    if any("=" in folder for folder in filesystem.list_folders(spark, path)):
        spark.catalog.recoverPartitions(name)

"""Input loaders and output locations for the built-in queries."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import silver
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.schemas import BLOG_FIELDS, TABLE_SCHEMAS
from tarnflow.session import run_concurrently
from tarnflow.sources.readers import read_parquet
from tarnflow.streaming.job import read_stream
from tarnflow.workspace import new_workspace_path

# Fixed reference time, so results do not depend on when a query runs.
AS_OF_TIME = datetime(2026, 1, 1)

BLOG_TABLES = tuple(BLOG_FIELDS)
TRAFFIC_TABLES = ("posts", "statistics_pages")


def get_table_path(data_dir: str, name: str) -> str:
    """Return the file or directory path of an input table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return read_parquet(spark, get_table_path(data_dir, name))


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return run_concurrently(
        spark, [partial(table, spark, data_dir, name) for name in names]
    )


def load_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by name."""
    return dict(zip(names, tables(spark, data_dir, *names), strict=True))


def load_cleaned_traffic(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read posts and page statistics and apply the silver transforms without writing the result."""
    bronze_tables = load_tables_by_name(spark, data_dir, *TRAFFIC_TABLES)
    return [silver.clean(name, df) for name, df in bronze_tables.items()]


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    return read_stream(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared workspace with a unique database name."""
    return Lake(
        spark, new_workspace_path(spark, "lake"), f"{SOURCE}_{uuid.uuid4().hex[:12]}"
    )

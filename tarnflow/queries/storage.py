"""Queries that read and write tables through files and the catalog."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.plans import bronze, gold_upkeep, silver, uploads
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import create_lake, table, get_table_path, tables
from tarnflow.schemas import STATISTICS_FIELDS, TABLE_SCHEMAS
from tarnflow.session import run_concurrently
from tarnflow.sources import readers, writers


def _round_trip_json(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = create_lake(spark).path("raw", table_name)
    if not writers.export_json(table(spark, data_dir, table_name), path):
        raise OSError(f"Could not export {table_name} to {path}")
    return readers.read_json(spark, path, TABLE_SCHEMAS[table_name])


def json_export_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts as a raw JSON dataset and read it back losslessly."""
    return _round_trip_json(spark, data_dir, "posts")


JSON_EXPORT_POSTS_SQL = "SELECT * FROM posts"


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a JSON export of the statistics updates using its schema, including timestamps."""
    return _round_trip_json(spark, data_dir, "statistics_updates")


JSON_SCAN_SQL = "SELECT * FROM statistics_updates"


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested object events as JSON Lines, then read them back and flatten them."""
    return uploads.flatten(_round_trip_json(spark, data_dir, "object_events"))


JSON_SINK_SQL = f"""
WITH {sql.UPLOADS}
SELECT event_id, event_time, detail_type, bucket, object_key, size_bytes, requester
FROM checked_events
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxonomy table, returning an empty DataFrame if it is missing."""
    table_name = "term_taxonomy"
    return readers.read_parquet(
        spark,
        get_table_path(data_dir, table_name),
        if_missing=TABLE_SCHEMAS[table_name],
    )


PARQUET_SCAN_SQL = "SELECT * FROM term_taxonomy"


def parquet_scan_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive statistics and their updates, then read both recursively as one table.

    Statistics are partitioned by year, and updates by month and day.
    """
    statistics_df, updates_df = tables(
        spark, data_dir, "statistics_pages", "statistics_updates"
    )
    lake = create_lake(spark)

    def archive_table(df: DataFrame, table_name: str, **partition_cols: Column) -> str:
        path = lake.path("archive", table_name)
        writers.append_parquet(
            df.withColumns(partition_cols), path, list(partition_cols)
        )
        return path

    update_partition_cols = {
        "month": F.month("extracted_at"),
        "day": F.dayofmonth("extracted_at"),
    }
    write_jobs = [
        partial(archive_table, statistics_df, "statistics_pages", year=F.year("date")),
        partial(
            archive_table, updates_df, "statistics_updates", **update_partition_cols
        ),
    ]
    paths = run_concurrently(spark, write_jobs)
    superset_schema = TABLE_SCHEMAS["statistics_updates"]
    merged_df = readers.read_parquet_recursive(spark, paths, at_least=superset_schema)
    return merged_df.select(*STATISTICS_FIELDS, "update_id", "extracted_at")


PARQUET_SCAN_RECURSIVE_SQL = """
SELECT * FROM statistics_pages UNION ALL BY NAME SELECT * FROM statistics_updates
"""


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze terms, then overwrite the same path with the cleaned terms."""
    path = create_lake(spark).path("silver", "terms")
    initial_df = writers.store(table(spark, data_dir, "terms"), path)
    return writers.store(silver.clean("terms", initial_df), path)


PARQUET_OVERWRITE_SINK_SQL = (
    "SELECT term_id, replace(name, '&amp;', '&') AS name, slug FROM terms"
)


def parquet_dataset_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append statistics and then their updates to one dataset partitioned by year."""
    path = create_lake(spark).path("archive", "statistics_log")
    for batch_df in tables(spark, data_dir, "statistics_pages", "statistics_updates"):
        output_df = batch_df.select(*STATISTICS_FIELDS, F.year("date").alias("year"))
        writers.append_parquet(output_df, path, ["year"])
    return spark.read.schema(output_df.schema).parquet(path)


PARQUET_DATASET_SINK_SQL = f"""
SELECT page_id, uri, type, date, count, id, year(date)::INT AS year
FROM ({PARQUET_SCAN_RECURSIVE_SQL})
"""


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the statistics updates into an empty table, keeping the latest record per key."""
    path = create_lake(spark).path("current", "statistics_pages")
    target_table = gold_upkeep.get_statistics_table(spark, path)
    target_table.upsert(table(spark, data_dir, "statistics_updates"))
    return target_table.read()


KEYED_UPSERT_SQL = f"WITH {sql.LATEST_UPDATES} SELECT * FROM winning_updates"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the bronze terms table, then read it by its catalog name."""
    lake = create_lake(spark)
    bronze.load_tables(lake, {"terms": table(spark, data_dir, "terms")})
    lake.register("bronze")
    return lake.table("bronze_terms")


CATALOG_SCAN_SQL = "SELECT * FROM terms"

"""Queries on music library exports uploaded to the landing buckets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.plans import library_exports
from tarnflow.plans.lake import Lake
from tarnflow.queries.inputs import create_lake, tables


def _ingest_exports(lake: Lake, data_dir: str) -> DataFrame:
    events, contents = tables(lake.spark, data_dir, "object_events", "object_contents")
    return library_exports.ingest(
        lake, events, library_exports.get_latest_files(contents)
    )


def library_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports that passed key validation and return the stored tracks."""
    return _ingest_exports(create_lake(spark), data_dir).withColumn(
        "other_fields", F.to_json("other_fields")
    )


def library_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly plays per artist from the cumulative play counts in consecutive exports."""
    lake = create_lake(spark)
    _ingest_exports(lake, data_dir)
    return library_exports.compute_monthly_plays(
        lake.table(f"bronze_{library_exports.TRACKS_TABLE}")
    )

"""Incremental updates and compaction for the statistics and gold tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.operators.columns import apply_mapping
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.keyed import get_latest_per_key
from tarnflow.operators.sizing import estimate_size_bytes, file_count
from tarnflow.plans import gold, silver
from tarnflow.schemas import TABLE_SCHEMAS, to_ddl, quoted
from tarnflow.sources import writers
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.sources.publish import repair
from tarnflow.sources.readers import read_parquet

# When a statistics row has several updates, keep the one that sorts highest on these columns.
UPDATE_ORDER_FIELDS = {"extracted_at": "timestamp_ntz", "update_id": "bigint"}
UPDATE_ORDER = tuple(UPDATE_ORDER_FIELDS)

MONTH_COLUMNS = ("statistics_date_year", "statistics_date_month")
TARGET_FILE_BYTES = 128 * 2**20
MIN_FILE_BYTES = 4 * 2**20


def get_statistics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the statistics table keyed by ``page_id``, versioned to ignore stale updates."""
    return KeyedTable(
        spark, path, TABLE_SCHEMAS["statistics_updates"], ["page_id"], UPDATE_ORDER
    )


def mark_as_initial_load(rows: DataFrame) -> DataFrame:
    """Set the update order columns to null so that any update supersedes these rows."""
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in UPDATE_ORDER_FIELDS.items()}
    )


class IncrementalGold:
    """Gold table with one row per statistics row, refreshed by upserting only the changes.

    A row removed by an update is kept as a tombstone, so that an older, late-arriving update
    cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{gold.GOLD_SCHEMA}, {to_ddl(UPDATE_ORDER_FIELDS)}, removed boolean"
        self.table = KeyedTable(spark, path, schema, ["statistics_id"], UPDATE_ORDER)

    def start(self, silver_posts: DataFrame, silver_statistics: DataFrame) -> None:
        """Run the initial load from deduplicated posts and statistics."""
        statistics = silver_statistics.select(
            *(source for source, _, _ in gold.STATISTICS_COLUMN_MAPPING)
        )
        gold_df = gold.join_post_details(
            statistics.distinct(), gold.select_post_details(silver_posts).distinct()
        )
        self.table.replace(
            mark_as_initial_load(gold_df).withColumn("removed", F.lit(False))
        )

    def refresh(self, silver_posts: DataFrame, updates: DataFrame) -> None:
        """Upsert statistics updates, which may insert, update, reassign or delete gold rows."""
        latest_updates = get_latest_per_key(updates, ["page_id"], UPDATE_ORDER)
        cleaned_updates = silver.clean("statistics_pages", latest_updates)
        order_mapping = (
            (name, name, dtype) for name, dtype in UPDATE_ORDER_FIELDS.items()
        )
        views = apply_mapping(
            cleaned_updates, (*gold.STATISTICS_COLUMN_MAPPING, *order_mapping)
        )
        changes = join_skewed(
            views,
            gold.select_post_details(silver_posts).distinct(),
            ["post_id"],
            "left",
        )
        self.table.upsert(
            changes.withColumn("removed", F.col("post_type").isNull()), unique=True
        )

    def read(self) -> DataFrame:
        """Return the current gold rows, excluding tombstones."""
        return self.table.read().where(~F.col("removed")).select(*gold.GOLD_FIELDS)


def append_months(rows: DataFrame, path: str) -> None:
    """Append gold rows to a dataset partitioned by statistics year and month."""
    writers.append_parquet(
        writers.rebalance_for_write(rows, MONTH_COLUMNS), path, MONTH_COLUMNS
    )


def replace_months(rows: DataFrame, path: str) -> None:
    """Overwrite the month partitions present in ``rows``, leaving other partitions untouched."""
    writers.replace_partitions(
        writers.rebalance_for_write(rows, MONTH_COLUMNS), path, MONTH_COLUMNS
    )


def summarize_months(spark: SparkSession, path: str) -> DataFrame:
    """Return the row count, distinct post count and total views per month of a gold dataset."""
    repair(spark, path)
    return (
        spark.read.schema(gold.GOLD_SCHEMA)
        .parquet(path)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("post_id").alias("posts"),
            F.zeroifnull(F.sum("statistics_count")).alias("views"),
        )
    )


def compact(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = (),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Deduplicate a Parquet table, compact it into fewer files, and return it.

    Files may exceed the target size if that is the only way to reduce their count. A table with one
    file per partition keeps that count. Old files are replaced only once the new ones are complete.
    """
    df = read_parquet(spark, path)
    row_hash = F.xxhash64(*map(quoted, df.columns))
    count_aggs = F.count("*").alias("total"), F.approx_count_distinct(row_hash).alias(
        "different"
    )
    partition_stats = df.groupBy(*partition_by).agg(*count_aggs).drop(*partition_by)
    distinct_ratio_expr = F.try_divide(F.sum("different"), F.sum("total"))
    num_partitions, distinct_ratio = partition_stats.agg(
        F.count("*"), distinct_ratio_expr
    ).first()
    size_bytes = estimate_size_bytes(df) * min(distinct_ratio or 0, 1)
    num_files = file_count(df)
    # Write smaller files when the table would fill only a few, to avoid leaving cores idle.
    parallelism = spark.sparkContext.defaultParallelism
    parallel_tasks = min(parallelism, int(size_bytes // MIN_FILE_BYTES), num_files // 2)
    # Each task writes one file, plus one for each table partition boundary that it spans.
    num_tasks = max(
        min(
            max(math.ceil(size_bytes / target_file_bytes), parallel_tasks),
            num_files - num_partitions,
        ),
        1,
    )
    if partition_by:
        compacted = df.distinct().repartitionByRange(num_tasks, *partition_by, row_hash)
    else:
        compacted = df.distinct().repartition(num_tasks, row_hash)
    return writers.store(compacted, path, partition_by=partition_by)

"""Utilities for storing intermediate results on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tarnflow.session import scoped_settings
from tarnflow.sources import filesystem


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tarnflow-"))
    return context.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/tarnflow/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory for intermediate results that is deleted when the application exits."""
    scratch_dir = new_workspace_path(spark, "scratch")
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives Spark accurate
    size statistics for planning downstream joins.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files after each action.

    A job that materializes every step then only needs enough disk space for its largest step.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return scoped_settings(spark, {config_key: "true"})


@contextmanager
def cached(df: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block, computing it eagerly by default.

    Lineage is preserved, so Spark can recompute partitions after executor loss. The data is
    unpersisted on exit, which makes this safe to use in every batch of a long-running stream.

    With ``eager=False``, the first action on ``df`` fills the cache, saving a pass over the data.
    """
    df.persist()
    try:
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()

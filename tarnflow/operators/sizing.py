"""Size estimation, and size-based broadcast and partitioning decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.workspace import materialize

_SKETCHES_PER_MERGE = 1024
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 96 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for a scan, conservative otherwise."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_count(df: DataFrame) -> int:
    """Return the number of input files of ``df`` without fetching their names."""
    return len(df._jdf.inputFiles())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose size Spark is likely to overestimate, such as invalid rows.

    With accurate statistics, a join can broadcast it if it fits and avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def sketch_merge_key() -> Column:
    """Return an extra grouping key for merging sketches in two stages.

    Without it, a single task would merge the sketches from every scan task.
    """
    return F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("_task_group")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small, single-task input across cores before expensive per-row work.

    Spark cannot split a Parquet row group. Larger inputs have several and are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if size_bytes <= _ROW_GROUP_BYTES and num_partitions > 1
        else df
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_if_small` only if the input has fewer files than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return repartition_if_small(df) if file_count(df) < parallelism else df

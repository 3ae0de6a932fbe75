"""Sessionization of activity intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.times import time_bucket


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge a key's intervals that overlap or are within ``gap_seconds``, summing ``sum_cols``.

    An interval runs from ``session_start`` to ``session_end`` and may be a single event or an
    existing session. Intervals starting in the same ``gap_seconds`` bucket always share a session
    and are pre-aggregated, so the per-key sort is bounded by the time range, not the event count.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    session_aggs = (
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    buckets = intervals.groupBy(
        *keys, time_bucket(start, gap_seconds).alias("_period")
    ).agg(*session_aggs)

    window = Window.partitionBy(*keys).orderBy("_period")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = start - max_previous_end > F.make_dt_interval(secs=F.lit(gap_seconds))
    sessionized = buckets.withColumn("_pause", exceeds_gap).withColumn(
        "_session", F.count_if("_pause").over(window)
    )
    return sessionized.groupBy(*keys, "_session").agg(*session_aggs).drop("_session")

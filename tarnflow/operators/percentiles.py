"""Exact percentiles of low-cardinality measures, such as durations in milliseconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count``, the totals of ``sums`` and each named percentile per key.

    Uses the nearest-rank method: percentile *p* of *n* values is at position *ceil(p n / 100)*.
    Rows are counted per value first, so only each key's histogram is sorted, not its rows.
    """
    totals = [F.sum(name).alias(name) for name in sums]
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("row_count"), *totals)
    window = Window.partitionBy(*keys)
    ranked = histogram.withColumns(
        {
            "_reached": F.sum("row_count").over(window.orderBy(value)),
            "_all": F.sum("row_count").over(window),
        }
    )
    percentile_cols = [
        F.min(F.when(F.col("_reached") * 100 >= F.col("_all") * p, F.col(value))).alias(
            name
        )
        for name, p in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *totals, *percentile_cols
    )

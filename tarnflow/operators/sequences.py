"""Ordered per-key operations that avoid sorting all rows of a key in a single task.

A standard window shuffles every row of a key to one task. These operators range-partition and sort
by key and order columns, split the rows into *blocks*, process the blocks in parallel, and then
combine the results using one or two boundary rows per block. The numbers of blocks and boundary
rows are both about the square root of the row count, regardless of key or timestamp skew.

The input is counted and sampled before sorting, so materialize it first if it is expensive.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all


def _with_block_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a ``_block`` ID shared by each block of consecutive rows in sort order."""
    block_size = math.isqrt(df.count()) + 1
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return sorted_df.withColumn(
        "_block", F.expr(f"monotonically_increasing_id() DIV {block_size}")
    )


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the ``carry`` columns of the adjacent rows.

    They are null for a key's first and last row, respectively. ``order`` must be unique per key.
    """
    value = F.struct(*carry)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    with_neighbors = _with_block_id(df, keys, order).withColumns(
        {
            "previous": F.lag(value).over(block_window),
            "next": F.lead(value).over(block_window),
        }
    )
    # Move a key's block boundary rows into one window partition. Interior rows keep their block.
    is_interior = F.col("previous").isNotNull() & F.col("next").isNotNull()
    regrouped = with_neighbors.withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return regrouped.withColumns(
        {
            "previous": F.coalesce("previous", F.lag(value).over(block_window)),
            "next": F.coalesce("next", F.lead(value).over(block_window)),
        }
    ).drop("_block")


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_col: str,
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``value_col`` with its running aggregate per key, including the current row.

    Only identical rows may tie in ``order``: a retried task must pick the same last row per block.
    """
    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy(*order)
    partial_aggs = _with_block_id(df, keys, order).withColumns(
        {
            value_col: agg_func(value_col).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_closes": F.lead("_block").over(ordered_window).isNull(),
        }
    )
    # Put the last rows of a key's blocks in one window partition to aggregate preceding blocks.
    boundary_window = Window.partitionBy(
        *keys, F.when(~F.col("_closes"), F.col("_block"))
    ).orderBy(*order)
    prefix_agg = agg_func(value_col).over(
        boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_aggs.withColumn("_earlier", F.when(F.col("_closes"), prefix_agg))
        .withColumn(
            value_col,
            merge_func(F.max("_earlier").over(block_window), F.col(value_col)),
        )
        .drop("_block", "_closes", "_earlier")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    with_ones = df.withColumn(output_col, F.lit(1))
    return _with_running_aggregate(
        with_ones, keys, order, output_col, F.sum, lambda acc, x: F.zeroifnull(acc) + x
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` row with the same key, as struct ``match``.

    Matches the latest preceding row, or the earliest following row if ``forward`` is set. Ties are
    broken by the remaining ``right`` columns: greatest for a backward join, least for a forward
    join. Null keys and timestamps never match. No candidate row pairs are generated.
    """
    match = F.struct(
        time_col, *(name for name in right.columns if name not in (*keys, time_col))
    )
    candidates = right.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, match.alias("match")
    )
    combined = union_all([left.withColumn("_asks", F.lit(True)), candidates])
    order = [
        F.desc_nulls_first(time_col) if forward else F.asc_nulls_first(time_col),
        F.asc_nulls_first("_asks") if allow_equal else F.asc_nulls_last("_asks"),
        *(name for name in combined.columns if name not in (*keys, time_col, "_asks")),
    ]
    agg_func, merge_func = (F.min, F.least) if forward else (F.max, F.greatest)
    matched = _with_running_aggregate(
        combined, keys, order, "match", agg_func, merge_func
    )
    return matched.where("_asks").drop("_asks")

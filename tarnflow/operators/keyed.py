"""Per-key deduplication, top-N and upsert. Map-side reduction avoids skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.operators.joins import rows_with_keys, null_safe_anti_join


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    An ``order_by`` column is shuffled twice, unless ``drop`` excludes it from the result.
    """
    output_cols = [name for name in df.columns if name not in drop]
    value_cols = [name for name in output_cols if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*output_cols)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based ``rank`` column.

    Spark applies a limit below 1,000 both before and after the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= limit)


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``changes``, keeping the entire row with the greatest ``order_by`` values per key.

    ``target`` must be unique by key. Rows with unaffected keys are only filtered, so a small merge
    does not sort the table.
    """
    changed_keys = changes.select(*keys).distinct()
    candidates = rows_with_keys(target, changed_keys).unionByName(changes)
    unchanged = null_safe_anti_join(target, changed_keys)
    return unchanged.unionByName(get_latest_per_key(candidates, keys, order_by))

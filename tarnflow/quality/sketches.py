"""Approximate metrics for page statistics, computed cheaply from bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.paths import uri_path
from tarnflow.functions.times import month_start
from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import filter_counts, find_frequent_values
from tarnflow.operators.sizing import sketch_merge_key

# 2^16 registers: at most 64 KB per sketch, and a standard error of about 0.4%.
HLL_PRECISION = 16
# Gives a rank error of about 0.04%.
KLL_SIZE = 8192


def _aggregate_sketches(
    df: DataFrame, by: Sequence[str], build_agg: Column, merge_agg: Column
) -> DataFrame:
    """Build and merge partial sketches, returning each group's ``row_count`` and ``sketch``."""
    partial_sketches = df.groupBy(*by, sketch_merge_key()).agg(
        F.count("*").alias("rows"), build_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("rows").alias("row_count"), merge_agg.alias("sketch")
    )


def _build_hll_sketches(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    return _aggregate_sketches(
        df, by, F.hll_sketch_agg(value, HLL_PRECISION), F.hll_union_agg("sketch")
    )


def build_monthly_uri_sketches(statistics: DataFrame) -> DataFrame:
    """Return the ``row_count`` and an HLL ``sketch`` of URIs per ``year`` and ``month``."""
    # HLL sketches ignore empty strings, so hash the URIs first.
    dated_df = statistics.dropna(subset=["uri", "date"]).withColumns(
        {"year": F.year("date").cast("bigint"), "month": F.month("date").cast("bigint")}
    )
    return _build_hll_sketches(dated_df, ["year", "month"], F.xxhash64("uri"))


def distinct_uris(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URIs per month, per year and overall, using only the monthly sketches."""
    return sketches.rollup("year", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_uris"),
    )


def estimate_view_count_quantiles(
    statistics: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate view count percentiles per page type. Each estimate is an observed value."""
    build_agg = F.kll_sketch_agg_bigint("count", KLL_SIZE)
    merge_agg = F.kll_merge_agg_bigint("sketch", KLL_SIZE)
    sketches = _aggregate_sketches(
        statistics.dropna(subset=["count"]), ["type"], build_agg, merge_agg
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    percentile_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), estimates)
    )
    quantiles_df = sketches.select(
        "type", "row_count", percentile_estimates.alias("percentile", "estimate")
    )
    return quantiles_df.select("type", "percentile", "row_count", "estimate")


def find_frequent_paths(
    statistics: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find paths occurring in at least ``min_support`` of rows, in one pass and bounded memory.

    The count error is less than ``tolerance`` times the total row count, so paths up to
    ``tolerance`` below ``min_support`` may also be reported.
    """
    top_k = math.ceil(1 / (min_support - tolerance))
    # The sketch error is at most 3.5 / max_items_tracked of all rows, under half the tolerance.
    max_items_tracked = math.ceil(8 / tolerance)
    paths = statistics.dropna(subset=["uri"]).select(
        uri_path(F.col("uri")).alias("path")
    )
    summary_df = find_frequent_values(paths, "path", top_k, max_items_tracked)
    return (
        summary_df.select("total", F.inline("top"))
        .where(F.col("count") >= F.col("total") * (min_support - tolerance / 2))
        .select(F.col("item").alias("path"), F.col("count").alias("estimated_rows"))
    )


def estimate_key_metrics(statistics: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each month's approximate distinct key count and fraction of rows matching a post.

    Raw rows are never shuffled: keys are aggregated into a sketch, and foreign keys are checked
    once per month and post id.
    """
    dated_df = statistics.withColumn("month", month_start(F.col("date")))
    key_estimates = _build_hll_sketches(
        dated_df, ["month"], F.col("page_id")
    ).selectExpr("month", "row_count AS rows", "hll_sketch_estimate(sketch) AS keys")
    post_id_counts = dated_df.groupBy("month", "id").agg(F.count("*").alias("linked"))
    matched_counts = filter_counts(post_id_counts, posts.select("id"), "left_semi")
    return (
        union_all([key_estimates, matched_counts])
        .groupBy("month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.least(F.sum("keys"), F.sum("rows")).alias("distinct_keys"),
            (F.zeroifnull(F.sum("linked")) / F.sum("rows")).alias("linked_share"),
        )
    )

"""Anomaly detection for daily row counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.operators.joins import with_exists_flag

HISTORY_WEEKS = 8
ANOMALY_THRESHOLD_STDDEVS = 4
# Clamp the MAD-based margin to these fractions of the baseline, regardless of past variability.
NARROWEST_MARGIN, WIDEST_MARGIN = 0.3, 0.7

_MAD_TO_STDDEV = 1.4826


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    return (
        sorted_values[(HISTORY_WEEKS - 1) // 2] + sorted_values[HISTORY_WEEKS // 2]
    ) / 2


def detect_volume_anomalies(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Return each day's ``row_count``, expected range and ``anomaly`` flag.

    The baseline is the median for the same weekday in preceding weeks, which makes it robust to
    weekly seasonality and past incidents. The margin scales with the median absolute deviation
    (MAD) of those weeks and is never narrower than Poisson noise. Days in the initial warm-up
    period only contribute history and have no bounds.
    """
    day = F.col(timestamp_col).cast("date").alias("day")
    daily_counts = (
        df.dropna(subset=[timestamp_col])
        .groupBy(day)
        .agg(F.count("*").alias("row_count"))
    )
    warmup_days = daily_counts.orderBy("day").limit(7 * HISTORY_WEEKS)

    history_window = (
        Window.partitionBy(F.weekday("day"))
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7 * HISTORY_WEEKS, -1)
    )
    zero_padding = F.array_repeat(F.lit(0), HISTORY_WEEKS)
    history = F.concat(F.collect_list("row_count").over(history_window), zero_padding)

    baseline = F.col("level")
    mad = _median(F.transform("history", lambda count: F.abs(count - baseline)))
    margin = F.greatest(
        F.least(
            ANOMALY_THRESHOLD_STDDEVS * _MAD_TO_STDDEV * mad, WIDEST_MARGIN * baseline
        ),
        NARROWEST_MARGIN * baseline,
        ANOMALY_THRESHOLD_STDDEVS * F.sqrt(baseline + 1),
    )
    within_bounds = F.col("row_count").between(
        F.col("lower_bound"), F.col("upper_bound")
    )
    return (
        with_exists_flag(daily_counts, warmup_days, "learning")
        .withColumn("history", F.slice(history, 1, HISTORY_WEEKS))
        .withColumn("level", _median(F.col("history")))
        .select(
            "day",
            "row_count",
            F.when(~F.col("learning"), F.greatest(baseline - margin, F.lit(0.0))).alias(
                "lower_bound"
            ),
            F.when(~F.col("learning"), baseline + margin).alias("upper_bound"),
        )
        .withColumn("anomaly", F.coalesce(~within_bounds, F.lit(False)))
    )

"""Forecast each post's views for the coming weeks."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.workspace import materialize_with_metrics

HORIZON_DAYS = 28
# Training examples use rolling forecast origins 1, 2, ... horizons before the cutoff.
TRAINING_ORIGINS = 6
LOOKBACK_DAYS = (7, 14, 28, 56, 112, 364)
# Upper bound on the logarithm of a 64-bit view total.
_MAX_LOG_VIEWS = 44.0


def forecast_views(daily_views: DataFrame, cutoff: date) -> DataFrame:
    """Forecast views over the horizon starting at ``cutoff`` for each post viewed before it.

    A single log-log regression across all posts predicts the next total from recent totals and the
    days since the first and last view. ``previous_views`` and ``actual_views``, the totals on either
    side of the cutoff, are returned for evaluation. Training uses only data before the cutoff.
    """
    examples, metrics = materialize_with_metrics(
        _build_examples(daily_views, cutoff), training=F.count_if(F.col("origin") > 0)
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    forecast_df = examples.where("origin = 0")
    if metrics["training"]:
        regression = LinearRegression(solver="normal", regParam=1e-4)
        forecast_df = regression.fit(examples.where("origin > 0")).transform(
            forecast_df
        )
    else:
        forecast_df = forecast_df.withColumn(
            "prediction", _clamped_log1p(F.col("previous_views"))
        )
    clamped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_VIEWS))
    return forecast_df.select(
        "post_id",
        "previous_views",
        "actual_views",
        F.expm1(clamped).alias("predicted_views"),
    )


def _clamped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def _build_examples(daily_views: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and a label per post and forecast origin (0 is the cutoff)."""
    days_ago = F.col("days_ago")

    def sum_views_between(start: int, end: int) -> Column:
        return F.sum(F.when(days_ago.between(start, end), F.col("views")).otherwise(0))

    views_by_origin = (
        daily_views.withColumn(
            "origin", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_ORIGINS)))
        )
        .withColumn(
            "days_ago",
            F.datediff(F.lit(cutoff), "day") - HORIZON_DAYS * F.col("origin"),
        )
        .where(days_ago > -HORIZON_DAYS)
    )
    lag_days = F.when(days_ago > 0, days_ago)
    future_views = sum_views_between(1 - HORIZON_DAYS, 0)
    features = [F.min(lag_days), F.max(lag_days)]
    for lookback in LOOKBACK_DAYS:
        features += [
            sum_views_between(1, lookback),
            F.count_if(days_ago.between(1, lookback)),
        ]
    return (
        views_by_origin.groupBy("post_id", "origin")
        .agg(
            F.count(lag_days).alias("past_days"),
            sum_views_between(1, HORIZON_DAYS).alias("previous_views"),
            future_views.alias("actual_views"),
            F.array(*map(_clamped_log1p, features)).alias("features"),
            _clamped_log1p(future_views).alias("label"),
        )
        .where("past_days > 0")
    )

"""Dataset freshness and endpoint health reports for API extraction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.paths import dataset_name_from_url
from tarnflow.functions.times import HOUR, periods_between, time_literal
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.percentiles import exact_percentiles
from tarnflow.plans.raw import classify_fetches
from tarnflow.plans.snapshots import SNAPSHOT_ORDER
from tarnflow.workspace import materialize


def dataset_freshness(fetches: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last attempt, last success and failures since then, per site and dataset."""
    keys = ["site", "dataset"]
    # Materialize without the response bodies so they are parsed only once.
    attempts = materialize(
        classify_fetches(fetches).select(
            "site",
            dataset_name_from_url(F.col("url")).alias("dataset"),
            F.struct(*SNAPSHOT_ORDER).alias("attempt"),
            F.isnull("problem").alias("good"),
        )
    )
    last_successes = (
        attempts.where("good").groupBy(*keys).agg(F.max("attempt").alias("last_good"))
    )
    is_after_last_success = F.isnull("last_good") | (
        F.col("attempt") > F.col("last_good")
    )
    return (
        join_skewed(attempts, last_successes, keys, "left")
        .groupBy(*keys)
        .agg(
            F.max("attempt.fetched_at").alias("last_attempt_at"),
            F.max("last_good.fetched_at").alias("last_good_at"),
            F.count_if(is_after_last_success).alias("failures_since"),
        )
        .withColumn(
            "age_hours",
            periods_between(F.col("last_good_at"), time_literal(as_of), HOUR),
        )
    )


def endpoint_health(fetches: DataFrame) -> DataFrame:
    """Return daily calls, errors, exact latency percentiles and bytes per dataset, across sites."""
    calls = fetches.select(
        dataset_name_from_url(F.col("url")).alias("dataset"),
        F.col("fetched_at").cast("date").alias("day"),
        "elapsed_ms",
        F.isnull("status").cast("int").alias("timeouts"),
        F.when(F.col("status") != 200, 1).otherwise(0).alias("http_errors"),
        F.zeroifnull(F.octet_length("body")).alias("body_bytes"),
    )
    daily_metrics = exact_percentiles(
        calls,
        keys=["dataset", "day"],
        value="elapsed_ms",
        percentiles={"median_ms": 50, "p95_ms": 95},
        sums=["timeouts", "http_errors", "body_bytes"],
    )
    return daily_metrics.select(
        "dataset",
        "day",
        F.col("row_count").alias("calls"),
        "timeouts",
        "http_errors",
        "median_ms",
        "p95_ms",
        "body_bytes",
    )

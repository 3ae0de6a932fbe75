"""Queries that return estimates from sketches or trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarnflow.analytics.views import aggregate_daily_views
from tarnflow.models import categories, emissions, forecast, rhythms
from tarnflow.plans.vehicles import get_latest_records
from tarnflow.quality import sketches, volume
from tarnflow.queries.inputs import TRAFFIC_TABLES, create_lake, table, tables
from tarnflow.sources.writers import store

# Four weeks before the as-of time, so the forecast can be backtested against actuals.
FORECAST_CUTOFF = date(2025, 12, 4)


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly URI sketches and estimate distinct counts by month, by year and overall."""
    monthly_sketches = sketches.build_monthly_uri_sketches(
        table(spark, data_dir, "statistics_pages")
    )
    return sketches.distinct_uris(
        store(monthly_sketches, create_lake(spark).path("gold", "uri_sketches"))
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count percentiles per page type, for setting data quality rule bounds."""
    return sketches.estimate_view_count_quantiles(
        table(spark, data_dir, "statistics_pages")
    )


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent paths in the statistics table using bounded memory."""
    return sketches.find_frequent_paths(table(spark, data_dir, "statistics_pages"))


def approx_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key uniqueness and referential integrity per month as a preliminary check."""
    return sketches.estimate_key_metrics(
        *tables(spark, data_dir, "statistics_pages", "posts")
    )


def dq_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages and spikes in daily page statistics row counts against a historical baseline."""
    return volume.detect_volume_anomalies(
        table(spark, data_dir, "statistics_pages"), "date"
    )


def co2_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the other vehicle attributes to impute missing emissions."""
    records = get_latest_records(table(spark, data_dir, "vehicle_responses"))
    return emissions.estimate_emissions(records)


def views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each post's views for four weeks from its history."""
    daily_views = aggregate_daily_views(*tables(spark, data_dir, *TRAFFIC_TABLES))
    return forecast.forecast_views(daily_views, FORECAST_CUTOFF)


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on post titles and predict a top-level category for each post."""
    inputs = tables(spark, data_dir, "posts", "term_taxonomy", "term_relationship")
    return categories.predict_categories(*inputs)


def weekly_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts by their day-of-week view distribution."""
    weekday_shares = rhythms.compute_weekday_shares(
        *tables(spark, data_dir, *TRAFFIC_TABLES)
    )
    return rhythms.cluster_weekday_profiles(weekday_shares)

"""Cluster posts by the day-of-week distribution of their views."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.analytics.views import aggregate_daily_views
from tarnflow.session import run_concurrently
from tarnflow.workspace import materialize_with_metrics

MIN_ACTIVE_DAYS = 14
# k-means can converge to a poor local optimum, so keep the best of several initializations.
SEEDS = (1, 2, 3)
# k-means stops early once its centroids converge. Reaching this iteration limit is an error.
MAX_STEPS = 1000


def compute_weekday_shares(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compute each post's ``shares`` of views per weekday, starting with Monday.

    Only positive counts are used. Posts viewed on fewer than ``MIN_ACTIVE_DAYS`` days are excluded.
    """
    views = F.col("views")
    shares = (
        F.sum(F.when(F.weekday("day") == weekday, views).otherwise(0)) / F.sum(views)
        for weekday in range(7)
    )
    return (
        aggregate_daily_views(posts, statistics.where("count > 0"))
        .groupBy("post_id")
        .agg(F.count("*").alias("days"), F.array(*shares).alias("shares"))
        .where(F.col("days") >= MIN_ACTIVE_DAYS)
        .drop("days")
    )


def cluster_weekday_profiles(shares: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add a k-means ``cluster`` column to the output of :func:`compute_weekday_shares`.

    Clusters are numbered in ascending order of their centroid's Monday share.
    """
    profiles, metrics = materialize_with_metrics(
        shares, differ=F.min("shares") != F.max("shares")
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if not metrics["differ"]:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_STEPS, predictionCol="cluster"
        )
        model = kmeans.fit(points)
        if model.summary.numIter >= MAX_STEPS:
            raise ArithmeticError(f"The clusters did not settle in {MAX_STEPS} steps")
        return model

    models = run_concurrently(
        shares.sparkSession, [partial(fit, seed) for seed in SEEDS]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(c) for c in best_model.clusterCenters()]
    cluster_id = F.get(
        F.lit([sorted(centroids).index(c) for c in centroids]), "cluster"
    )
    return (
        best_model.transform(points).drop("features").withColumn("cluster", cluster_id)
    )

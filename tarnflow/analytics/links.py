"""Graph reports on posts: parent hierarchies, shared URL paths and pingbacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.analytics.views import blog_posts, published
from tarnflow.functions.paths import uri_path
from tarnflow.operators.graphs import (
    connected_components,
    propagate_scores,
    resolve_roots,
)
from tarnflow.operators.joins import join_skewed
from tarnflow.workspace import materialize, materialize_with_metrics


def resolve_post_hierarchy(posts: DataFrame) -> DataFrame:
    """Return each post's root ancestor and depth, flagging parent chains that contain a cycle."""
    roots = resolve_roots(
        posts.selectExpr("id AS node", "post_parent AS parent").distinct()
    )
    return roots.selectExpr(
        "node AS post_id", "root AS root_id", "depth", "root IS NULL AS in_loop"
    )


def group_posts_by_shared_path(statistics: DataFrame) -> DataFrame:
    """Group posts that share a URL path, directly or transitively.

    Each post is linked only to the lowest post id on each of its paths, which yields the same
    connected components as linking all pairs.
    """
    page_views = statistics.where("uri IS NOT NULL AND id != 0").select(
        "page_id",
        F.col("id").alias("node"),
        uri_path(F.col("uri")).alias("path"),
        "count",
    )
    post_paths = materialize(
        page_views.distinct()
        .groupBy("node", "path")
        .agg(F.zeroifnull(F.sum("count")).alias("views"))
    )
    path_stats = post_paths.groupBy("path").agg(
        F.min("node").alias("lowest"), F.count("*").alias("ids")
    )
    edges = join_skewed(post_paths, path_stats.where("ids > 1"), ["path"]).select(
        "node", "lowest"
    )
    members = materialize(
        post_paths.groupBy("node")
        .agg(F.sum("views").alias("views"))
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS post_id", "coalesce(component, node) AS group_id", "views")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("views").alias("group_views")
    )
    with_group_totals = join_skewed(members, groups, ["group_id"])
    return with_group_totals.select("post_id", "group_id", "group_size", "group_views")


def compute_pingback_pagerank(
    posts: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute PageRank for published posts, with each ``score`` accurate to ``tolerance``.

    A post links to every other post whose ``guid`` it has pinged. Many posts may share a guid, so
    post-to-post edges are never materialized: scores propagate between guids and are joined back
    to posts at the end. Dangling nodes distribute their rank evenly, which only scales all scores
    by the same factor.
    """
    pinged_urls = F.array_remove(F.array_distinct(F.split("pinged", "\n")), "")
    nodes = blog_posts(
        published(posts),
        F.coalesce("guid", F.lit("")).alias("guid"),
        pinged_urls.alias("pinged"),
    )
    guid_groups = nodes.groupBy("guid").agg(
        F.min("post_id").alias("address"), F.count("*").alias("residents")
    )
    enriched_nodes = materialize(join_skewed(nodes, guid_groups, ["guid"]))
    targets = enriched_nodes.where("post_id = address").selectExpr(
        "guid", "address AS target", "residents"
    )
    outbound_pings = enriched_nodes.selectExpr(
        "post_id", "address", "explode(pinged) AS guid"
    )
    pings = materialize(
        join_skewed(outbound_pings, targets, ["guid"])
        .selectExpr(
            "post_id", "address", "target", "residents - INT(target = address) AS links"
        )
        .where("links > 0")
    )
    # A post that pings its own shared guid does not receive its own ping, so it gets only a
    # fraction (``part``) of that guid's score.
    has_self_ping = F.max(F.expr("INT(target = address)"))
    out_links = F.sum("links")
    sender_stats = pings.groupBy("post_id").agg(
        out_links.alias("out_links"),
        has_self_ping.alias("own_pings"),
        (out_links / (out_links + damping * has_self_ping)).alias("part"),
    )
    weighted_edges = (
        pings.join(sender_stats, "post_id")
        .groupBy(F.col("address").alias("source"), "target")
        .agg(F.sum(damping * F.col("part") / F.col("out_links")).alias("weight"))
    )
    guid_scores = (
        propagate_scores(weighted_edges, tolerance)
        .withColumnRenamed("node", "address")
        .join(pings.groupBy("target").count().toDF("address", "pings"), "address")
    )
    post_scores, metrics = materialize_with_metrics(
        join_skewed(
            enriched_nodes.select("post_id", "address"),
            guid_scores,
            ["address"],
            "left",
        )
        .join(sender_stats, "post_id", "left")
        .selectExpr(
            "post_id",
            "coalesce(pings, 0) - coalesce(own_pings, 0) AS in_links",
            "coalesce(out_links, 0) AS out_links",
            "coalesce(value, 1) * coalesce(part, 1) AS score",
        ),
        total=F.sum("score"),
    )
    return post_scores.withColumn("score", F.col("score") / F.lit(metrics["total"]))

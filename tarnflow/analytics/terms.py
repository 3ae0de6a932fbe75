"""Reports on the categories and tags of blog posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.analytics.views import blog_posts, published, aggregate_post_views
from tarnflow.functions.text import restore_ampersands
from tarnflow.functions.times import month_start
from tarnflow.operators.columns import union_all
from tarnflow.operators.graphs import aggregate_subtrees
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.sets import find_frequent_pairs, find_top_k_similar
from tarnflow.workspace import materialize

CATEGORY, TAG = "category", "post_tag"


def filings(relationships: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Join distinct post-term links to ``taxonomy``, returning its columns and ``post_id``."""
    links = relationships.selectExpr(
        "object_id AS post_id", "term_taxonomy_id"
    ).distinct()
    return join_skewed(links, taxonomy, ["term_taxonomy_id"])


def _filter_taxonomy(taxonomy: DataFrame, *taxonomy_types: str) -> DataFrame:
    return taxonomy.where(F.col("taxonomy").isin(*taxonomy_types))


def _join_term_names(taxonomy: DataFrame, terms: DataFrame) -> DataFrame:
    joined = _filter_taxonomy(taxonomy, CATEGORY, TAG).join(terms, "term_id", "left")
    name = restore_ampersands(F.col("name")).alias("name")
    return joined.select("term_taxonomy_id", "taxonomy", name)


def _get_post_tags(
    posts: DataFrame, taxonomy: DataFrame, relationships: DataFrame
) -> DataFrame:
    tag_links = filings(
        relationships, _filter_taxonomy(taxonomy, TAG).select("term_taxonomy_id")
    )
    post_tags = join_skewed(tag_links, blog_posts(posts), ["post_id"], "left_semi")
    return materialize(
        post_tags.selectExpr("post_id AS owner", "term_taxonomy_id AS item")
    )


def post_terms(
    posts: DataFrame, terms: DataFrame, taxonomy: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return each post with the sorted names of its ``categories`` and ``tags``."""

    def collect_names(taxonomy_type: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("taxonomy") == taxonomy_type, F.col("name")))
        )

    terms_by_post = (
        filings(relationships, _join_term_names(taxonomy, terms))
        .groupBy("post_id")
        .agg(
            collect_names(CATEGORY).alias("categories"),
            collect_names(TAG).alias("tags"),
        )
    )
    posts_with_terms = blog_posts(posts, "post_title").join(
        terms_by_post, "post_id", "left"
    )
    return posts_with_terms.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("categories", "tags")}
    )


def aggregate_monthly_term_views(
    posts: DataFrame,
    statistics: DataFrame,
    terms: DataFrame,
    taxonomy: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Count monthly viewed posts and views per category and tag. Posts count under each term."""
    monthly = aggregate_post_views(
        posts, statistics, month_start(F.col("date")).alias("month")
    )
    # One row per post keeps the join one-to-many. Array size is bounded by the number of months.
    views_by_post = monthly.groupBy("post_id").agg(
        F.collect_list(F.struct("month", "views")).alias("months")
    )
    links = relationships.selectExpr(
        "object_id AS post_id", "term_taxonomy_id"
    ).distinct()
    return (
        join_skewed(links, views_by_post, ["post_id"])
        .select("term_taxonomy_id", F.inline("months"))
        .groupBy("term_taxonomy_id", "month")
        .agg(F.count("*").alias("posts"), F.sum("views").alias("views"))
        .join(_join_term_names(taxonomy, terms), "term_taxonomy_id")
        .select("term_taxonomy_id", "month", "taxonomy", "name", "posts", "views")
    )


def tag_pairs(
    posts: DataFrame, taxonomy: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Return tag pairs that co-occur in at least two posts, with their ``lift``."""
    post_tags = _get_post_tags(posts, taxonomy, relationships)
    tagged_post_count = post_tags.select("owner").distinct().count()
    pairs = find_frequent_pairs(post_tags).toDF(
        "tag_a", "tag_b", "posts_both", "posts_a", "posts_b"
    )
    count_product = F.col("posts_a").cast("double") * F.col("posts_b")
    return pairs.withColumn(
        "lift", F.col("posts_both") * float(tagged_post_count) / count_product
    )


def related_posts(
    posts: DataFrame, taxonomy: DataFrame, relationships: DataFrame, limit: int = 5
) -> DataFrame:
    """For each published post, return the top ``limit`` other published posts by tag similarity."""
    top_matches = find_top_k_similar(
        _get_post_tags(published(posts), taxonomy, relationships), limit
    )
    return top_matches.toDF(
        "post_id", "rank", "related_id", "shared_tags", "similarity"
    )


def category_tree_views(
    posts: DataFrame,
    statistics: DataFrame,
    taxonomy: DataFrame,
    relationships: DataFrame,
) -> DataFrame:
    """Return the size, distinct post count and total views of each category's subtree.

    Most posts have one or two categories. These are pre-aggregated by category set, so only one
    representative per set is propagated up the tree.
    """
    categories = _filter_taxonomy(taxonomy, CATEGORY).withColumnRenamed(
        "term_id", "node"
    )
    post_categories = materialize(
        filings(relationships, categories.select("term_taxonomy_id", "node"))
    )

    group_key = F.struct(
        F.min("node"), F.max("node"), F.when(F.count("*") > 2, F.col("post_id"))
    )
    totals = F.count("*").alias("posts"), F.sum("views").alias("views")
    representatives = materialize(
        post_categories.groupBy("post_id")
        .agg(group_key.alias("filing"))
        .join(blog_posts(posts), "post_id")
        .join(aggregate_post_views(posts, statistics), "post_id", "left")
        .groupBy("filing")
        .agg(F.min("post_id").alias("post_id"), *totals)
        .drop("filing")
    )
    post_members = join_skewed(post_categories, representatives, ["post_id"])
    category_members = categories.selectExpr(
        "node", "node AS term_id", "1L AS subtree_size"
    )
    member_key = F.struct("post_id", "term_id")
    members = union_all([post_members, category_members]).withColumn(
        "member", member_key
    )
    rolled_up = aggregate_subtrees(
        categories, members, ["subtree_size", "posts", "views"]
    )
    return rolled_up.withColumnRenamed("node", "term_id")

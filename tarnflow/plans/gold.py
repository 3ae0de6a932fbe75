"""Gold layer: page statistics for blog posts, joined with post details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.text import is_prefix_match
from tarnflow.operators.columns import apply_mapping
from tarnflow.operators.joins import join_skewed
from tarnflow.plans import silver
from tarnflow.plans.lake import Lake
from tarnflow.schemas import to_ddl
from tarnflow.sources.readers import read_parquet_recursive
from tarnflow.sources.writers import BeforeWrite, store, unchanged

GOLD_TABLE = "statistics_postname"

# Column mappings as (silver column, gold column, data type).
POST_COLUMN_MAPPING = (
    ("id", "post_id", "bigint"),
    ("post_title", "post_title", "string"),
    ("post_status", "post_status", "string"),
    ("post_parent", "post_parent", "bigint"),
    ("post_type", "post_type", "string"),
    ("post_date_todate", "post_date", "timestamp_ntz"),
    ("post_date_year", "post_date_year", "bigint"),
    ("post_date_month", "post_date_month", "bigint"),
    ("post_date_day", "post_date_day", "bigint"),
)
STATISTICS_COLUMN_MAPPING = (
    ("id", "post_id", "bigint"),
    ("page_id", "statistics_id", "bigint"),
    ("date_todate", "statistics_date", "timestamp_ntz"),
    ("count", "statistics_count", "bigint"),
    ("date_year", "statistics_date_year", "bigint"),
    ("date_month", "statistics_date_month", "bigint"),
    ("date_day", "statistics_date_day", "bigint"),
)

GOLD_FIELDS = {
    name: dtype for _, name, dtype in (*POST_COLUMN_MAPPING, *STATISTICS_COLUMN_MAPPING)
}
GOLD_SCHEMA = to_ddl(GOLD_FIELDS)


def is_blog_post() -> Column:
    """Check whether ``post_type`` starts with ``post`` (matches ``post_series``, not ``Post``)."""
    return is_prefix_match(F.col("post_type"), "post")


def select_post_details(silver_posts: DataFrame) -> DataFrame:
    """Filter to blog posts and map their columns to the gold schema."""
    return apply_mapping(silver_posts.where(is_blog_post()), POST_COLUMN_MAPPING)


def join_post_details(
    silver_statistics: DataFrame, post_details: DataFrame
) -> DataFrame:
    """Join statistics to :func:`select_post_details`, spreading skewed post IDs across tasks."""
    views = apply_mapping(
        silver_statistics.dropna(subset=["id"]), STATISTICS_COLUMN_MAPPING
    )
    return join_skewed(views, post_details, ["post_id"]).select(*GOLD_FIELDS)


def build_post_statistics(
    silver_posts: DataFrame, silver_statistics: DataFrame
) -> DataFrame:
    """Build the gold rows. Unmatched statistics and posts are dropped; duplicate keys fan out."""
    return join_post_details(silver_statistics, select_post_details(silver_posts))


def publish(
    spark: SparkSession, posts_path: str, statistics_path: str, gold_path: str
) -> DataFrame:
    """Rebuild gold from all Parquet files under the two silver paths; return the stored table."""
    posts, statistics = (
        read_parquet_recursive(spark, [path], merge_schema=False)
        for path in (posts_path, statistics_path)
    )
    return store(build_post_statistics(posts, statistics), gold_path)


def rebuild(lake: Lake, before_write: BeforeWrite = unchanged) -> DataFrame:
    """Rebuild a lake's gold table like :func:`publish`, tolerating unpublished silver tables."""
    gold_df = build_post_statistics(
        silver.read(lake, "posts"), silver.read(lake, "statistics_pages")
    )
    return store(before_write(gold_df), lake.path("gold", GOLD_TABLE))

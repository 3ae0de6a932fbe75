"""Individual silver and gold transformations, each applied to a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import text, times
from tarnflow.operators import columns, joins
from tarnflow.plans import gold, silver
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import TRAFFIC_TABLES, table, tables


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the posts columns that are excluded from the silver layer."""
    return columns.drop_columns(
        table(spark, data_dir, "posts"), silver.RECIPES["posts"].drop
    )


DROP_COLUMNS_SQL = """
SELECT id, post_date, post_title, post_status, post_modified, post_parent, post_type FROM posts
"""


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, rename and cast the silver posts columns to match the gold schema."""
    posts = silver.clean("posts", table(spark, data_dir, "posts"))
    return columns.apply_mapping(posts, gold.POST_COLUMN_MAPPING)


APPLY_MAPPING_SQL = f"""
WITH {sql.SILVER_POSTS}
SELECT id AS post_id, post_title, post_status, post_parent, post_type,
       post_date_todate AS post_date, post_date_year, post_date_month, post_date_day
FROM silver_posts
"""


def filter_regex_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to rows whose type starts with ``post``."""
    blog_posts = table(spark, data_dir, "posts").where(gold.is_blog_post())
    return blog_posts.select("id", "post_type", "post_title")


FILTER_REGEX_PREFIX_SQL = """
SELECT id, post_type, post_title FROM posts WHERE regexp_matches(post_type, '^post')
"""


def inner_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join page statistics to posts of all types on post ID."""
    posts, statistics = tables(spark, data_dir, *TRAFFIC_TABLES)
    views = statistics.selectExpr("id AS post_id", "page_id", "date", "count")
    post_details = posts.select("id", "post_type", "post_title")
    return joins.inner_equi_join(views, post_details, ["post_id"], ["id"])


INNER_EQUI_JOIN_SQL = """
SELECT id AS post_id, page_id, date, count, post_type, post_title
FROM statistics_pages JOIN posts USING (id)
"""


def replace_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's name before and after unescaping ``&amp;``."""
    cleaned_name = text.restore_ampersands(F.col("name")).alias("cleaned_name")
    return table(spark, data_dir, "terms").select("term_id", "name", cleaned_name)


REPLACE_LITERAL_SQL = (
    "SELECT term_id, name, replace(name, '&amp;', '&') AS cleaned_name FROM terms"
)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's publication date string as a timestamp without time zone."""
    parsed_timestamp = times.parse_timestamp(F.col("post_date")).alias(
        "post_date_todate"
    )
    return table(spark, data_dir, "posts").select("id", "post_date", parsed_timestamp)


PARSE_TIMESTAMP_SQL = f"""
SELECT id, post_date, {sql.parse_strict_timestamp("post_date")} AS post_date_todate FROM posts
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each statistics row's date."""
    dates = table(spark, data_dir, "statistics_pages").select("page_id", "date")
    return dates.withColumns(times.date_parts(F.col("date"), "date"))


DATE_PARTS_SQL = f"""
SELECT page_id, date, {sql.extract_date_parts("date", "date")} FROM statistics_pages
"""

"""Queries on how posts relate to terms and to each other."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.analytics import links, terms
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import (
    BLOG_TABLES,
    TRAFFIC_TABLES,
    create_lake,
    table,
    tables,
)
from tarnflow.sources.writers import store

_TAXONOMY_TABLES = ("term_taxonomy", "term_relationship")

_TERM_ASSIGNMENTS = """filings AS (
    SELECT DISTINCT post_id, post_status, term_taxonomy_id, term_id, taxonomy,
           replace(name, '&amp;', '&') AS name
    FROM blog_posts JOIN term_relationship ON object_id = post_id
    JOIN term_taxonomy USING (term_taxonomy_id) LEFT JOIN terms USING (term_id)
    WHERE taxonomy IN ('category', 'post_tag'))"""


def gold_post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a gold table of posts with their category and tag names."""
    post_terms_df = terms.post_terms(
        *tables(spark, data_dir, "posts", "terms", *_TAXONOMY_TABLES)
    )
    return store(post_terms_df, create_lake(spark).path("gold", "post_terms"))


GOLD_POST_TERMS_SQL = f"""
WITH {sql.BLOG_POSTS}, {_TERM_ASSIGNMENTS}
SELECT post_id, post_title,
       list_sort(list_distinct(list(if(taxonomy = 'category', name, NULL)))) AS categories,
       list_sort(list_distinct(list(if(taxonomy = 'post_tag', name, NULL)))) AS tags
FROM blog_posts LEFT JOIN filings USING (post_id) GROUP BY post_id, post_title
"""


def term_monthly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly views for each category and tag."""
    return terms.aggregate_monthly_term_views(*tables(spark, data_dir, *BLOG_TABLES))


TERM_MONTHLY_VIEWS_SQL = f"""
WITH {sql.VIEW_ROWS}, {_TERM_ASSIGNMENTS}
SELECT term_taxonomy_id, month, taxonomy, name, count(DISTINCT post_id) AS posts,
       sum(count)::BIGINT AS views
FROM filings JOIN view_rows USING (post_id) GROUP BY ALL
"""


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for tag pairs."""
    return terms.tag_pairs(*tables(spark, data_dir, "posts", *_TAXONOMY_TABLES))


TAG_PAIRS_SQL = f"""
WITH {sql.BLOG_POSTS}, {_TERM_ASSIGNMENTS},
tags AS (
    SELECT post_id, term_taxonomy_id AS tag, count(*) OVER (PARTITION BY tag) AS posts
    FROM filings WHERE taxonomy = 'post_tag')
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts_both, a.posts AS posts_a,
       b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM tags) / (a.posts * b.posts) AS lift
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts HAVING count(*) >= 2
"""


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related posts for each published post by Jaccard similarity of tags."""
    return terms.related_posts(*tables(spark, data_dir, "posts", *_TAXONOMY_TABLES))


RELATED_POSTS_SQL = f"""
WITH {sql.BLOG_POSTS}, {_TERM_ASSIGNMENTS},
tags AS (
    SELECT post_id, term_taxonomy_id AS tag, count(*) OVER (PARTITION BY post_id) AS size
    FROM filings WHERE taxonomy = 'post_tag' AND post_status = 'publish'),
pairs AS (
    SELECT a.post_id, b.post_id AS related_id, count(*) AS shared_tags,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM tags a JOIN tags b ON a.tag = b.tag AND a.post_id <> b.post_id
    GROUP BY a.post_id, b.post_id, a.size, b.size)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_id)::INT AS rank,
       related_id, shared_tags, similarity
FROM pairs QUALIFY rank <= 5
"""


def category_tree_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post counts and views through a category hierarchy of any depth."""
    return terms.category_tree_views(
        *tables(spark, data_dir, *TRAFFIC_TABLES, *_TAXONOMY_TABLES)
    )


CATEGORY_TREE_VIEWS_SQL = f"""
WITH RECURSIVE {sql.VIEW_ROWS}, {_TERM_ASSIGNMENTS},
categories AS (SELECT term_id, parent FROM term_taxonomy WHERE taxonomy = 'category'),
subtree AS (
    SELECT term_id AS top, term_id FROM categories
    UNION
    SELECT top, c.term_id FROM subtree s JOIN categories c ON c.parent = s.term_id),
members AS (
    SELECT DISTINCT top, post_id FROM subtree JOIN filings USING (term_id)
    WHERE taxonomy = 'category'),
totals AS (
    SELECT top, count(DISTINCT post_id) AS posts, sum(views) AS views
    FROM members LEFT JOIN daily USING (post_id) GROUP BY top)
SELECT top AS term_id, count(*) AS subtree_size, coalesce(posts, 0) AS posts,
       coalesce(views, 0)::BIGINT AS views
FROM subtree LEFT JOIN totals USING (top) GROUP BY ALL
"""


def post_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every page, revision and attachment to its root ancestor, at any depth."""
    return links.resolve_post_hierarchy(table(spark, data_dir, "posts"))


POST_HIERARCHY_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id, post_parent FROM posts),
placed AS (
    SELECT id, id AS root_id, 0 AS depth FROM nodes n
    WHERE NOT EXISTS (FROM nodes p WHERE p.id = n.post_parent)
    UNION ALL
    SELECT n.id, root_id, depth + 1 FROM placed p JOIN nodes n ON n.post_parent = p.id)
SELECT id AS post_id, root_id, depth, root_id IS NULL AS in_loop
FROM nodes LEFT JOIN placed USING (id)
"""


def page_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group posts into connected components by shared URL path and sum each group's views."""
    return links.group_posts_by_shared_path(table(spark, data_dir, "statistics_pages"))


PAGE_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE sightings AS (
    SELECT id, string_split(uri, '?')[1] AS path, coalesce(sum(count), 0) AS views
    FROM (SELECT DISTINCT * FROM statistics_pages WHERE uri IS NOT NULL AND id <> 0) GROUP BY ALL),
reached AS (
    SELECT id, id AS other FROM sightings
    UNION
    SELECT r.id, b.id
    FROM reached r JOIN sightings a ON a.id = r.other JOIN sightings b ON b.path = a.path),
members AS (SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id)
SELECT id AS post_id, group_id, group_size,
       sum(sum(views)) OVER (PARTITION BY group_id)::BIGINT AS group_views
FROM members JOIN sightings USING (id) GROUP BY id, group_id, group_size
"""


def pingback_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of pingbacks between published posts."""
    return links.compute_pingback_pagerank(table(spark, data_dir, "posts"))

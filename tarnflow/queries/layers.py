"""Queries that build and maintain the silver and gold layers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import time_literal
from tarnflow.plans import bronze, gates, gold, gold_upkeep, silver, workflow
from tarnflow.quality.profile import describe_columns
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import (
    AS_OF_TIME,
    BLOG_TABLES,
    TRAFFIC_TABLES,
    load_cleaned_traffic,
    create_lake,
    table,
    tables,
    load_tables_by_name,
)
from tarnflow.schemas import STATISTICS_FIELDS
from tarnflow.session import create_local_dataframe, run_concurrently

# The cutoff between the two gold loads, and the month that is reloaded after both.
FIRST_LOAD_END = datetime(2025, 1, 1)
RELOADED_MONTH = (datetime(2025, 6, 1), datetime(2025, 7, 1))


def _publish_silver(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    lake = create_lake(spark)
    silver.publish(lake, dataset, table(spark, data_dir, dataset))
    return silver.read(lake, dataset)


def silver_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver posts, dropping 13 columns and parsing two timestamp strings into date parts."""
    return _publish_silver(spark, data_dir, "posts")


SILVER_POSTS_SQL = f"WITH {sql.SILVER_POSTS} SELECT * FROM silver_posts"


def silver_statistics_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver page statistics, adding date part columns."""
    return _publish_silver(spark, data_dir, "statistics_pages")


SILVER_STATISTICS_PAGES_SQL = (
    f"WITH {sql.SILVER_STATISTICS} SELECT * FROM silver_statistics_pages"
)


def silver_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver terms, dropping the term group and unescaping ampersands in names."""
    return _publish_silver(spark, data_dir, "terms")


SILVER_TERMS_SQL = (
    "SELECT term_id, replace(name, '&amp;', '&') AS name, slug FROM terms"
)


def silver_term_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver taxonomy, dropping the description and parent columns."""
    return _publish_silver(spark, data_dir, "term_taxonomy")


SILVER_TERM_TAXONOMY_SQL = (
    "SELECT term_taxonomy_id, term_id, taxonomy FROM term_taxonomy"
)


def silver_term_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver post-to-term relationships, dropping the order column."""
    return _publish_silver(spark, data_dir, "term_relationship")


SILVER_TERM_RELATIONSHIP_SQL = (
    "SELECT object_id, term_taxonomy_id FROM term_relationship"
)


def reject_empty_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the blog tables to silver and report which were rejected as empty."""
    reports = silver.publish_all(
        create_lake(spark), load_tables_by_name(spark, data_dir, *BLOG_TABLES)
    )
    rows = [(name, report.replaced, report.rows) for name, report in reports.items()]
    return create_local_dataframe(
        spark, rows, "dataset string, published boolean, row_count bigint"
    )


REJECT_EMPTY_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) > 0 AS published, count(*) AS row_count FROM {name}"
    for name in BLOG_TABLES
)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the silver layer from bronze and report the outcome per dataset."""
    lake = create_lake(spark)
    bronze.load_tables(
        lake, load_tables_by_name(spark, data_dir, *BLOG_TABLES, "statistics_updates")
    )
    return silver.refresh(lake)


SILVER_REFRESH_SQL = """
WITH shapes(dataset, rows_in, columns_in, width) AS (
    SELECT 'posts', count(*), 20, 15 FROM posts
    UNION ALL SELECT 'statistics_pages', count(*), 6, 10 FROM statistics_pages
    UNION ALL SELECT 'terms', count(*), 4, 3 FROM terms
    UNION ALL SELECT 'term_taxonomy', count(*), 5, 3 FROM term_taxonomy
    UNION ALL SELECT 'term_relationship', count(*), 3, 2 FROM term_relationship
    UNION ALL SELECT 'statistics_updates', count(*), 8, NULL FROM statistics_updates)
SELECT dataset, rows_in > 0 AND width IS NOT NULL AS ok,
       CASE WHEN rows_in = 0 THEN 'empty' WHEN width IS NULL THEN 'unmapped' END AS reason,
       rows_in, columns_in::BIGINT AS columns_in, if(ok, rows_in, NULL) AS rows_out,
       if(ok, width, NULL)::BIGINT AS columns_out
FROM shapes
"""


def gold_post_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver posts and statistics tables, then build the gold table from them."""
    lake = create_lake(spark)
    silver.publish_all(lake, load_tables_by_name(spark, data_dir, *TRAFFIC_TABLES))
    return gold.rebuild(lake)


GOLD_POST_STATISTICS_SQL = sql.gold_rows()


def catalog_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and gold, register their tables in the catalog, and profile each one."""
    lake = create_lake(spark)
    inputs = load_tables_by_name(spark, data_dir, *BLOG_TABLES)
    jobs = (bronze.load_tables, partial(silver.publish_all, allow_empty=True))
    run_concurrently(spark, [partial(job, lake, inputs) for job in jobs])
    gold.rebuild(lake)
    table_names = lake.register("bronze", "silver", "gold")
    return describe_columns({name: lake.table(name) for name in table_names})


_LAKE_TABLES = {
    **{f"bronze_{name}": f"SELECT * FROM {name}" for name in BLOG_TABLES},
    "silver_posts": SILVER_POSTS_SQL,
    "silver_statistics_pages": SILVER_STATISTICS_PAGES_SQL,
    "silver_terms": SILVER_TERMS_SQL,
    "silver_term_taxonomy": SILVER_TERM_TAXONOMY_SQL,
    "silver_term_relationship": SILVER_TERM_RELATIONSHIP_SQL,
    "gold_statistics_postname": GOLD_POST_STATISTICS_SQL,
}

CATALOG_DISCOVER_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, column_name, ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type,
           (SELECT count(*) FROM ({query})) AS row_count, null_count
    FROM (SELECT *, row_number() OVER ()::INT AS ordinal FROM (DESCRIBE {query}))
    JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({query}))
          ON COLUMNS(*) INTO NAME column_name VALUE null_count) USING (column_name)"""
    for name, query in _LAKE_TABLES.items()
)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process recorded API responses through raw, bronze, silver, data quality checks and gold."""
    lake = create_lake(spark)
    runs, fetches = tables(spark, data_dir, "extract_runs", "api_fetches")
    return workflow.run_workflow(
        spark, lake.root, AS_OF_TIME, runs, fetches, lake.database
    )


MEDALLION_END_TO_END_SQL = f"""
WITH {sql.RAW_OUTCOMES},
landed AS (
    SELECT dataset, unnest({sql.parse_json_records("body")}) AS record FROM raw_outcomes WHERE landed),
landed_statistics AS (
    SELECT {sql.extract_statistics_fields("record")} FROM landed WHERE dataset = 'statistics_pages'),
landed_posts AS (
    SELECT {sql.extract_json_integer("record", "ID")} AS id,
           {sql.extract_json_string("record", "post_title")} AS post_title,
           {sql.extract_json_string("record", "post_status")} AS post_status,
           {sql.extract_json_integer("record", "post_parent")} AS post_parent,
           {sql.extract_json_string("record", "post_type")} AS post_type,
           {sql.extract_json_string("record", "post_date")} AS post_date
    FROM landed WHERE dataset = 'posts')
{sql.gold_rows("landed_posts", "landed_statistics")}
"""


def statistics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated page statistics, then upsert the re-extracted rows by key."""
    statistics, updates = tables(
        spark, data_dir, "statistics_pages", "statistics_updates"
    )
    path = create_lake(spark).path("current", "statistics_pages")
    statistics_table = gold_upkeep.get_statistics_table(spark, path)
    statistics_table.replace(gold_upkeep.mark_as_initial_load(statistics.distinct()))
    statistics_table.merge(updates)
    return statistics_table.read().select(*STATISTICS_FIELDS, "update_id")


STATISTICS_UPSERT_SQL = f"""
WITH {sql.LATEST_UPDATES}
SELECT page_id, uri, type, date, count, id, update_id FROM winning_updates
UNION ALL
SELECT DISTINCT *, NULL FROM statistics_pages ANTI JOIN winning_updates USING (page_id)
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table, then refresh it incrementally from the statistics updates."""
    posts, statistics = load_cleaned_traffic(spark, data_dir)
    gold_table = gold_upkeep.IncrementalGold(
        spark, create_lake(spark).path("current", gold.GOLD_TABLE)
    )
    gold_table.start(posts, statistics)
    gold_table.refresh(posts, table(spark, data_dir, "statistics_updates"))
    return gold_table.read()


GOLD_INCREMENTAL_REFRESH_SQL = sql.gold_rows(
    "(SELECT DISTINCT * FROM posts)", f"({STATISTICS_UPSERT_SQL})"
)


def gold_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold year/month partitions in two loads, overwrite one month, and summarize by month."""
    posts, statistics = load_cleaned_traffic(spark, data_dir)
    path = create_lake(spark).path("gold", gold.GOLD_TABLE)
    date_col = F.col("date")
    cutoff, start, end = map(time_literal, (FIRST_LOAD_END, *RELOADED_MONTH))
    for write, date_filter in (
        (gold_upkeep.append_months, date_col < cutoff),
        (gold_upkeep.append_months, (date_col >= cutoff) | date_col.isNull()),
        (gold_upkeep.replace_months, (date_col >= start) & (date_col < end)),
    ):
        write(gold.build_post_statistics(posts, statistics.where(date_filter)), path)
    return gold_upkeep.summarize_months(spark, path)


GOLD_PARTITIONED_WRITE_SQL = f"""
SELECT statistics_date_year, statistics_date_month, count(*) AS row_count,
       count(DISTINCT post_id) AS posts, coalesce(sum(statistics_count), 0)::BIGINT AS views
FROM ({GOLD_POST_STATISTICS_SQL}) GROUP BY ALL
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and gold by month, accounting for dropped or duplicated rows and views."""
    return gates.reconcile(*tables(spark, data_dir, *TRAFFIC_TABLES))


LAYER_RECONCILIATION_SQL = """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS bronze_rows,
       count(*) FILTER (copies IS NULL) AS orphan_rows,
       count(*) FILTER (copies = 0) AS filtered_rows, count(*) FILTER (copies > 0) AS kept_rows,
       coalesce(sum(copies), 0)::BIGINT AS gold_rows,
       coalesce(sum(count), 0)::BIGINT AS bronze_views,
       coalesce(sum(count * copies), 0)::BIGINT AS gold_views
FROM statistics_pages
LEFT JOIN (SELECT id, count(*) FILTER (starts_with(post_type, 'post')) AS copies
           FROM posts GROUP BY id) USING (id)
GROUP BY 1
"""

"""Queries on blog post traffic."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.analytics import views
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import TRAFFIC_TABLES, table, tables


def _load_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.aggregate_daily_views(*tables(spark, data_dir, *TRAFFIC_TABLES))


def post_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views per post, with a 7-day rolling sum and a running total."""
    return views.with_running_view_totals(_load_daily_views(spark, data_dir))


POST_DAILY_VIEWS_SQL = f"""
WITH {sql.VIEW_ROWS}
SELECT *, sum(views) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS views_7d,
       sum(views) OVER days::BIGINT AS views_to_date
FROM daily WINDOW days AS (PARTITION BY post_id ORDER BY day)
"""


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each post's lifetime traffic, including posts with no views."""
    posts, statistics = tables(spark, data_dir, *TRAFFIC_TABLES)
    return views.compute_lifetime_metrics(
        posts, views.aggregate_daily_views(posts, statistics)
    )


POST_PERFORMANCE_SQL = f"""
WITH {sql.VIEW_ROWS},
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY post_id, streak) AS length
    FROM (SELECT *, day - row_number() OVER (PARTITION BY post_id ORDER BY day)::INT AS streak
          FROM daily))
SELECT post_id, post_title, coalesce(sum(views), 0)::BIGINT AS views, count(day) AS active_days,
       min(day) AS first_day, max(day) AS last_day,
       first(day ORDER BY views DESC, day) AS best_day, coalesce(max(length), 0) AS longest_streak
FROM blog_posts LEFT JOIN streaks USING (post_id) GROUP BY post_id, post_title
"""


def top_posts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten posts by views, including their previous month's views."""
    return views.get_monthly_top_posts(*tables(spark, data_dir, *TRAFFIC_TABLES))


TOP_POSTS_MONTHLY_SQL = f"""
WITH {sql.VIEW_ROWS},
monthly AS (SELECT post_id, month, sum(count)::BIGINT AS views FROM view_rows GROUP BY ALL)
SELECT m.month,
       row_number() OVER (PARTITION BY m.month ORDER BY m.views DESC, m.post_id)::INT AS rank,
       m.post_id, post_title, m.views, coalesce(p.views, 0) AS previous_views,
       m.views / nullif(sum(m.views) OVER (PARTITION BY m.month), 0) AS share
FROM monthly m JOIN blog_posts USING (post_id)
LEFT JOIN monthly p ON p.post_id = m.post_id AND p.month = m.month - INTERVAL 1 MONTH
QUALIFY rank <= 10
"""


def views_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post views by day, month and year, with a grand total."""
    return views.rollup_views_by_date(_load_daily_views(spark, data_dir))


VIEWS_CALENDAR_ROLLUP_SQL = f"""
WITH {sql.VIEW_ROWS}
SELECT ['day', 'month', 'year', 'all'][bit_count(grouping(year, month, day)) + 1] AS level,
       year, month, day, sum(count)::BIGINT AS views, count(DISTINCT post_id) AS posts
FROM (SELECT post_id, count, year(date) AS year, month(date) AS month, day(date) AS day
      FROM view_rows)
GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
"""


def publish_cohort_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views by publication-month cohort and post age."""
    return views.aggregate_cohort_views(*tables(spark, data_dir, *TRAFFIC_TABLES))


PUBLISH_COHORT_VIEWS_SQL = f"""
WITH {sql.VIEW_ROWS},
members AS (
    SELECT post_id, date_trunc('month', {sql.parse_strict_timestamp("post_date")})::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_posts
    FROM blog_posts WHERE post_status = 'publish')
SELECT cohort, date_diff('month', cohort, month)::INT AS age_months, cohort_posts,
       count(DISTINCT post_id) AS viewed_posts, sum(count)::BIGINT AS views,
       sum(count) / cohort_posts AS views_per_post
FROM members JOIN view_rows USING (post_id) WHERE month >= cohort GROUP BY 1, 2, 3
"""


def campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly page views to campaign sources using the ``utm_source`` URL parameter."""
    return views.campaign_traffic(table(spark, data_dir, "statistics_pages"))


CAMPAIGN_TRAFFIC_SQL = """
WITH visits AS (
    SELECT DISTINCT *, string_split(uri, '?')[1] AS path,
           list_filter(string_split(uri[length(path) + 2:], '&'),
                       lambda p: starts_with(p, 'utm_source='))[1] AS parameter
    FROM statistics_pages WHERE date IS NOT NULL AND count IS NOT NULL)
SELECT date_trunc('month', date)::DATE AS month, nullif(lower(parameter[12:]), '') AS source,
       sum(count)::BIGINT AS views, count(DISTINCT path) AS paths
FROM visits GROUP BY 1, 2
"""


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a post's views spike above its rolling baseline."""
    return views.detect_view_spikes(_load_daily_views(spark, data_dir))


VIEW_SPIKES_SQL = f"""
WITH {sql.VIEW_ROWS}
SELECT d.post_id, d.day, d.views, count(*) AS baseline_days, avg(e.views) AS baseline
FROM daily d JOIN daily e ON e.post_id = d.post_id AND e.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY d.post_id, d.day, d.views
HAVING count(*) >= 7 AND sum(e.views) > 0 AND d.views * count(*) >= 5 * sum(e.views)
"""


def views_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each post's views to its latest revision as of the view date."""
    return views.aggregate_revision_views(*tables(spark, data_dir, *TRAFFIC_TABLES))


VIEWS_BY_REVISION_SQL = f"""
WITH {sql.VIEW_ROWS},
revisions AS (
    SELECT id, post_parent, {sql.parse_strict_timestamp("post_date")} AS since
    FROM posts WHERE post_type = 'revision'),
attributed AS (
    SELECT v.*, r.id AS revision_id
    FROM view_rows v LEFT JOIN revisions r ON r.post_parent = v.post_id AND r.since <= v.date
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY since DESC, r.id DESC) = 1)
SELECT post_id, revision_id, sum(count)::BIGINT AS views, min(day) AS first_day,
       max(day) AS last_day
FROM attributed GROUP BY ALL
"""

"""Reports on blog post traffic.

A *view row* is a statistics row for a blog post with a non-null date and count. Redelivered rows
are deduplicated. Every report pre-aggregates by post and day before joining or sorting, which
limits skew: even a viral post has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnflow.functions.paths import uri_parameter, uri_path
from tarnflow.functions.times import month_start, parse_timestamp
from tarnflow.operators.keyed import get_top_n_per_key
from tarnflow.operators.sequences import asof_join
from tarnflow.plans.gold import is_blog_post
from tarnflow.workspace import materialize


def blog_posts(posts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per blog post, with its ``post_id`` and the given columns."""
    return (
        posts.where(is_blog_post())
        .select(F.col("id").alias("post_id"), *columns)
        .distinct()
    )


def published(posts: DataFrame) -> DataFrame:
    """Filter to rows with status ``publish``."""
    return posts.where(F.col("post_status") == "publish")


def aggregate_post_views(
    posts: DataFrame, statistics: DataFrame, *period: Column
) -> DataFrame:
    """Sum ``views`` by ``post_id`` and, optionally, by ``period``, an expression on ``date``."""
    view_rows = (
        statistics.selectExpr("page_id", "id AS post_id", "date", "count")
        .dropna()
        .distinct()
    )
    totals = view_rows.groupBy("post_id", *period).agg(F.sum("count").alias("views"))
    return totals.join(blog_posts(posts), "post_id", "left_semi")


def aggregate_daily_views(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Sum ``views`` by ``post_id`` and ``day``. Days without view rows are omitted."""
    return aggregate_post_views(
        posts, statistics, F.col("date").cast("date").alias("day")
    )


def _post_day_window() -> WindowSpec:
    return Window.partitionBy("post_id").orderBy(F.unix_date("day"))


def with_running_view_totals(daily: DataFrame) -> DataFrame:
    """Add rolling 7-day and cumulative totals to daily views."""
    window, views = _post_day_window(), F.sum("views")
    return daily.withColumns(
        {
            "views_7d": views.over(window.rangeBetween(-6, 0)),
            "views_to_date": views.over(window),
        }
    )


def detect_view_spikes(
    daily: DataFrame, lookback_days: int = 28, min_active_days: int = 7, factor: int = 5
) -> DataFrame:
    """Return days with at least ``factor`` times the post's mean views over recent active days."""
    lookback_window = _post_day_window().rangeBetween(-lookback_days, -1)
    # Use decimals to keep the comparison exact and avoid overflow.
    views = F.col("views").cast("decimal(19,0)")
    days = F.col("baseline_days")
    total = F.col("total")
    return (
        daily.withColumns(
            {
                "baseline_days": F.count("*").over(lookback_window),
                "total": F.sum(views).over(lookback_window),
            }
        )
        .where(
            (days >= min_active_days) & (total > 0) & (views * days >= total * factor)
        )
        .withColumn("baseline", total.cast("double") / days)
        .drop("total")
    )


def compute_lifetime_metrics(posts: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute total views, active days, peak day and longest streak per post, even if unviewed."""
    streak_id = F.unix_date("day") - F.row_number().over(_post_day_window())
    best_day_key = F.struct("views", (-F.unix_date("day")).alias("earliness"), "day")
    streaks = (
        daily.withColumn("streak", streak_id)
        .groupBy("post_id", "streak")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max(best_day_key).alias("best"),
        )
    )
    lifetime = streaks.groupBy("post_id").agg(
        F.sum("views").alias("views"),
        F.sum("days").alias("active_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("best")["day"].alias("best_day"),
        F.max("days").alias("longest_streak"),
    )
    summary = blog_posts(posts, "post_title").join(lifetime, "post_id", "left")
    return summary.fillna(0, ["views", "active_days", "longest_streak"])


def get_monthly_top_posts(
    posts: DataFrame, statistics: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each month's most viewed posts, with their view share and previous month's views."""
    monthly = materialize(
        aggregate_post_views(
            posts, statistics, month_start(F.col("date")).alias("month")
        )
    )
    totals = monthly.groupBy("month").agg(F.sum("views").alias("total"))
    top_posts = get_top_n_per_key(
        monthly, ["month"], [F.desc("views"), "post_id"], limit
    )
    previous = monthly.select(
        "post_id",
        F.add_months("month", 1).alias("month"),
        F.col("views").alias("previous_views"),
    )
    return (
        top_posts.join(totals, "month")
        .join(blog_posts(posts, "post_title"), "post_id")
        .join(previous, ["post_id", "month"], "left")
        .select(
            "month",
            "rank",
            "post_id",
            "post_title",
            "views",
            F.zeroifnull("previous_views").alias("previous_views"),
            F.try_divide("views", "total").alias("share"),
        )
    )


def rollup_views_by_date(daily: DataFrame) -> DataFrame:
    """Roll up views and distinct viewed posts by day, month and year, with a grand total."""
    with_date_parts = daily.select(
        "post_id",
        "views",
        F.year("day").cast("bigint").alias("year"),
        F.month("day").cast("bigint").alias("month"),
        F.dayofmonth("day").cast("bigint").alias("day"),
    )
    level = F.get(F.lit(["day", "month", "year", "all"]), F.bit_count(F.grouping_id()))
    totals = with_date_parts.rollup("year", "month", "day").agg(
        level.alias("level"),
        F.sum("views").alias("views"),
        F.count_distinct("post_id").alias("posts"),
    )
    return totals.select("level", "year", "month", "day", "views", "posts")


def aggregate_cohort_views(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Aggregate views by publication-month cohort and post age in calendar months."""
    cohort = month_start(parse_timestamp(F.col("post_date"))).alias("cohort")
    post_cohorts = blog_posts(published(posts), cohort).dropna()
    cohort_sizes = post_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_posts")
    )
    return (
        aggregate_post_views(
            published(posts), statistics, month_start(F.col("date")).alias("month")
        )
        .join(post_cohorts, "post_id")
        .where("month >= cohort")
        .groupBy(
            "cohort",
            (_month_number("month") - _month_number("cohort")).alias("age_months"),
        )
        .agg(F.count("*").alias("viewed_posts"), F.sum("views").alias("views"))
        .join(cohort_sizes, "cohort")
        .select("cohort", "age_months", "cohort_posts", "viewed_posts", "views")
        .withColumn("views_per_post", F.col("views") / F.col("cohort_posts"))
    )


def _month_number(date_col: str) -> Column:
    return 12 * F.year(date_col) + F.month(date_col)


def aggregate_revision_views(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Sum views by post and the revision as of the view time (null before the first revision)."""
    revisions = (
        posts.where(F.col("post_type") == "revision")
        .groupBy(
            F.col("post_parent").alias("post_id"),
            parse_timestamp(F.col("post_date")).alias("date"),
        )
        .agg(F.max("id").alias("revision_id"))
    )
    post_views = aggregate_post_views(posts, statistics, F.col("date"))
    return (
        asof_join(materialize(post_views), materialize(revisions), ["post_id"], "date")
        .groupBy("post_id", F.col("match.revision_id").alias("revision_id"))
        .agg(
            F.sum("views").alias("views"),
            F.min("date").cast("date").alias("first_day"),
            F.max("date").cast("date").alias("last_day"),
        )
    )


def campaign_traffic(
    statistics: DataFrame, query_param: str = "utm_source"
) -> DataFrame:
    """Count views and distinct paths across all pages by month and lowercased campaign source."""
    uri = F.col("uri")
    page_views = statistics.dropna(subset=["date", "count"]).select(
        "page_id",
        "count",
        month_start(F.col("date")).alias("month"),
        F.lower(uri_parameter(uri, query_param)).alias("source"),
        uri_path(uri).alias("path"),
    )
    return (
        page_views.distinct()
        .groupBy("month", "source")
        .agg(F.sum("count").alias("views"), F.count_distinct("path").alias("paths"))
    )

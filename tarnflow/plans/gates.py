"""Data quality gates for page statistics, and reconciliation with the gold layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.times import month_start
from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import rows_with_keys
from tarnflow.plans import gold
from tarnflow.plans.lake import Lake
from tarnflow.quality.evaluation import evaluate, flag_rows
from tarnflow.quality.rules import Rule
from tarnflow.quality.rulesets import SILVER_STATISTICS_RULES
from tarnflow.schemas import STATISTICS_FIELDS
from tarnflow.sources.writers import store, write_split


def quarantine_statistics(
    lake: Lake,
    silver_posts: DataFrame,
    silver_statistics: DataFrame,
    as_of: datetime,
    rules: Sequence[Rule] = SILVER_STATISTICS_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Validate rows, write them to separate clean and quarantined tables, and return both."""
    get_table = {"silver_posts": silver_posts}.__getitem__
    flagged = flag_rows(silver_statistics, rules, get_table, as_of)
    clean, quarantined = write_split(
        flagged.select(*STATISTICS_FIELDS, "failed_rules"),
        lake.path("checked", "statistics_pages"),
        F.size("failed_rules") == 0,
        ("clean", "quarantined"),
    )
    return clean.drop("failed_rules"), quarantined


def publish_passing_months(
    lake: Lake,
    silver_posts: DataFrame,
    silver_statistics: DataFrame,
    as_of: datetime,
    rules: Sequence[Rule] = SILVER_STATISTICS_RULES,
) -> DataFrame:
    """Validate statistics by month, and build gold from months that pass every row-level rule.

    Writes the rule results per month. Returns each month's row count, failed rules, publication
    status and gold row count.
    """
    statistics = silver_statistics.withColumn("month", month_start(F.col("date")))
    get_table = {"silver_posts": silver_posts}.__getitem__
    rule_results = lake.report(
        "quality_by_month", evaluate(statistics, rules, get_table, as_of, ["month"])
    )
    monthly_status = rule_results.groupBy("month").agg(
        F.bool_and("passed").alias("passed")
    )
    # Safe to broadcast: there is at most one row per calendar month, regardless of table size.
    passing_months = F.broadcast(monthly_status.where("passed").select("month"))
    gold_df = store(
        gold.build_post_statistics(
            silver_posts, rows_with_keys(statistics, passing_months)
        ),
        lake.path("gold", gold.GOLD_TABLE),
    )
    gold_by_month = gold_df.groupBy(
        month_start(F.col("statistics_date")).alias("month")
    )
    metrics = union_all(
        [rule_results, gold_by_month.agg(F.count("*").alias("gold_rows"))]
    )
    failed_rule = F.when(~F.col("passed"), F.col("rule_id"))
    return metrics.groupBy("month").agg(
        F.max("row_count").alias("row_count"),
        F.sort_array(F.collect_list(failed_rule)).alias("failed_rules"),
        F.bool_and("passed").alias("published"),
        F.zeroifnull(F.sum("gold_rows")).alias("gold_rows"),
    )


def reconcile(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Reconcile monthly row and view counts with gold, including dropped rows and join fan-out.

    Both tables are aggregated per post before the join, so the gold table is never built.
    """
    monthly_traffic = statistics.groupBy(
        month_start(F.col("date")).alias("month"), "id"
    ).agg(F.count("*").alias("rows"), F.zeroifnull(F.sum("count")).alias("views"))
    post_counts = posts.groupBy("id").agg(
        F.count_if(gold.is_blog_post()).alias("copies")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return (
        monthly_traffic.join(post_counts, "id", "left")
        .groupBy("month")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            count_rows_where(F.col("copies").isNull()).alias("orphan_rows"),
            count_rows_where(F.col("copies") == 0).alias("filtered_rows"),
            count_rows_where(F.col("copies") > 0).alias("kept_rows"),
            F.sum(F.col("rows") * F.zeroifnull("copies")).alias("gold_rows"),
            F.sum("views").alias("bronze_views"),
            F.sum(F.col("views") * F.zeroifnull("copies")).alias("gold_views"),
        )
    )

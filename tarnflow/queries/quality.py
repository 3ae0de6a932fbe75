"""Queries that evaluate data quality rules, and report and handle their failures."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import gates, silver, workflow
from tarnflow.quality import keys, profile, rules, rulesets, suggestions
from tarnflow.quality.evaluation import evaluate_tables
from tarnflow.queries import rule_sql
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import (
    AS_OF_TIME,
    BLOG_TABLES,
    TRAFFIC_TABLES,
    load_cleaned_traffic,
    create_lake,
    get_table_path,
    load_tables_by_name,
)
from tarnflow.schemas import BLOG_FIELDS


def _run_suite(
    spark: SparkSession, data_dir: str, dataset: str, *related_datasets: str
) -> DataFrame:
    """Publish a dataset's silver table and validate it against bronze, using catalog names."""
    lake = create_lake(spark)
    lake.attach("bronze", dataset, get_table_path(data_dir, dataset))
    silver.publish_all(
        lake, load_tables_by_name(spark, data_dir, dataset, *related_datasets)
    )
    table_name = f"silver_{dataset}"
    (results_df,) = workflow.run_quality_checks(
        lake, AS_OF_TIME, {table_name: rulesets.SILVER_RULESETS[table_name]}
    )
    return results_df


def dq_posts_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 27 rules on silver posts and store the results."""
    return _run_suite(spark, data_dir, "posts")


DQ_POSTS_SUITE_SQL = f"SELECT * EXCLUDE (table_name) FROM ({rule_sql.POSTS_RESULTS})"


def dq_statistics_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the 20 rules on silver page statistics and store the results."""
    return _run_suite(spark, data_dir, "statistics_pages", "posts")


DQ_STATISTICS_SUITE_SQL = (
    f"SELECT * EXCLUDE (table_name) FROM ({rule_sql.STATISTICS_RESULTS})"
)


def dq_taxonomy_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a ruleset spanning the three taxonomy tables and store the results."""
    inputs = load_tables_by_name(spark, data_dir, "posts", *rulesets.TAXONOMY_RULESETS)
    results_df = evaluate_tables(
        rulesets.TAXONOMY_RULESETS, inputs.__getitem__, AS_OF_TIME
    )
    return create_lake(spark).report("quality/taxonomy", results_df)


DQ_TAXONOMY_SUITE_SQL = rule_sql.TAXONOMY_RESULTS


def _evaluate_selected_rules(
    inputs: Mapping[str, DataFrame], rule_filter: Callable[[rules.Rule], bool]
) -> DataFrame:
    selected_rules = {
        name: list(filter(rule_filter, ruleset))
        for name, ruleset in rulesets.SILVER_RULESETS.items()
    }
    selected_rules = {
        name: ruleset for name, ruleset in selected_rules.items() if ruleset
    }
    return evaluate_tables(selected_rules, inputs.__getitem__, AS_OF_TIME)


def _check_silver(
    spark: SparkSession, data_dir: str, rule_filter: Callable[[rules.Rule], bool]
) -> DataFrame:
    """Evaluate the selected silver rules on posts and statistics without writing any output."""
    inputs = {}
    for name, df in load_tables_by_name(spark, data_dir, *TRAFFIC_TABLES).items():
        inputs |= {f"bronze_{name}": df, f"silver_{name}": silver.clean(name, df)}
    return _evaluate_selected_rules(inputs, rule_filter)


def _check_by_rule_type(
    spark: SparkSession, data_dir: str, rule_type: type[rules.Rule]
) -> DataFrame:
    return _check_silver(spark, data_dir, lambda rule: isinstance(rule, rule_type))


def _check_by_bounds(
    spark: SparkSession, data_dir: str, *bounds: rules.Bounds
) -> DataFrame:
    return _check_silver(
        spark, data_dir, lambda rule: getattr(rule, "allowed", None) in bounds
    )


def _check_silver_sql(condition: str) -> str:
    return f"""
        SELECT * REPLACE (row_number() OVER (ORDER BY table_name, rule_id)::INT AS rule_id)
        FROM (({rule_sql.POSTS_RESULTS}) UNION ALL ({rule_sql.STATISTICS_RESULTS}))
        WHERE {condition}"""


def _check_bounds_sql(column_pattern: str) -> str:
    return _check_silver_sql(
        f"rule = 'ColumnValues' AND column_name SIMILAR TO '{column_pattern}'"
    )


def dq_evaluate_ruleset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both silver rulesets as one list of 47 rules."""
    return _check_by_rule_type(spark, data_dir, rules.Rule)


DQ_EVALUATE_RULESET_SQL = _check_silver_sql("true")


def dq_column_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the silver table schemas have the expected number of columns."""
    return _check_by_rule_type(spark, data_dir, rules.ColumnCount)


DQ_COLUMN_COUNT_SQL = _check_silver_sql("rule = 'ColumnCount'")


def dq_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the silver tables are not empty."""
    return _check_by_rule_type(spark, data_dir, rules.RowCount)


DQ_ROW_COUNT_SQL = _check_silver_sql("rule = 'RowCount'")


def dq_row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver tables and check that their row counts match their bronze sources."""
    lake = create_lake(spark)
    sources = load_tables_by_name(spark, data_dir, *TRAFFIC_TABLES)
    silver.publish_all(lake, sources)
    inputs = {f"bronze_{name}": df for name, df in sources.items()}
    inputs |= {f"silver_{name}": silver.read(lake, name) for name in sources}
    return _evaluate_selected_rules(
        inputs, lambda rule: isinstance(rule, rules.RowCountMatch)
    )


DQ_ROW_COUNT_MATCH_SQL = _check_silver_sql("rule = 'RowCountMatch'")


def dq_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the primary keys of the silver tables are unique and non-null."""
    return _check_by_rule_type(spark, data_dir, rules.IsPrimaryKey)


DQ_PRIMARY_KEY_SQL = _check_silver_sql("rule = 'IsPrimaryKey'")


def dq_is_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required silver columns contain no nulls."""
    return _check_by_rule_type(spark, data_dir, rules.IsComplete)


DQ_IS_COMPLETE_SQL = _check_silver_sql("rule = 'IsComplete'")


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the share of statistics rows referencing an existing post meets the threshold."""
    return _check_by_rule_type(spark, data_dir, rules.ReferentialIntegrity)


DQ_REFERENTIAL_INTEGRITY_SQL = _check_silver_sql("rule = 'ReferentialIntegrity'")


def dq_values_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silver columns that have a minimum allowed value."""
    return _check_by_bounds(
        spark, data_dir, rulesets.NON_NEGATIVE, rulesets.YEAR_BOUNDS
    )


DQ_VALUES_COMPARE_SQL = _check_bounds_sql("post_parent|.*_year")


def dq_values_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the silver columns that have exclusive lower and upper bounds."""
    ranges = (rulesets.MONTH_BOUNDS, rulesets.DAY_BOUNDS, rulesets.VIEW_COUNT_BOUNDS)
    return _check_by_bounds(spark, data_dir, *ranges)


DQ_VALUES_BETWEEN_SQL = _check_bounds_sql("count|.*_month|.*_day")


def dq_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no silver timestamp is later than the as-of time."""
    return _check_by_bounds(spark, data_dir, rulesets.NOT_FUTURE)


DQ_NOT_FUTURE_SQL = _check_bounds_sql(".*_todate")


def dq_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined statistics separately; return invalid rows with failed rules."""
    traffic_dfs = load_cleaned_traffic(spark, data_dir)
    _, quarantined_df = gates.quarantine_statistics(
        create_lake(spark), *traffic_dfs, AS_OF_TIME
    )
    return quarantined_df


DQ_ROW_QUARANTINE_SQL = f"""
WITH {rule_sql.FLAGGED_STATISTICS} SELECT * FROM flagged WHERE len(failed_rules) > 0
"""


def dq_gated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to gold only the months whose statistics pass the quality rules."""
    traffic_dfs = load_cleaned_traffic(spark, data_dir)
    return gates.publish_passing_months(create_lake(spark), *traffic_dfs, AS_OF_TIME)


DQ_GATED_GOLD_SQL = f"""
WITH {rule_sql.FLAGGED_STATISTICS},
months AS (
    SELECT date_trunc('month', date)::DATE AS month, count(*) AS row_count,
           flatten(list(failed_rules)) AS breaches
    FROM flagged GROUP BY 1),
gold_months AS (
    SELECT date_trunc('month', statistics_date)::DATE AS month, count(*) AS gold_rows
    FROM ({sql.gold_rows()}) GROUP BY 1),
judged AS (
    SELECT *, 10 * len(list_filter(breaches, lambda rule: rule = 12)) > row_count AS unlinked,
           list_sort(list_filter(list_distinct(breaches), lambda rule: rule <> 12 OR unlinked))
               AS failed_rules
    FROM months)
SELECT month, row_count, failed_rules, len(failed_rules) = 0 AS published,
       if(published, coalesce(gold_rows, 0), 0) AS gold_rows
FROM judged LEFT JOIN gold_months USING (month)
"""


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates of four candidate keys, distinguishing identical from conflicting rows."""
    inputs = load_tables_by_name(
        spark, data_dir, *(key.split(".")[0] for key in keys.BLOG_CANDIDATE_KEYS)
    )
    return keys.find_duplicate_keys(keys.BLOG_CANDIDATE_KEYS, inputs.__getitem__)


DQ_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS key_name, {column} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {column} HAVING count(*) > 1"""
    for table, column in (key.split(".") for key in keys.BLOG_CANDIDATE_KEYS)
)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values across the five blog tables."""
    inputs = load_tables_by_name(spark, data_dir, *BLOG_TABLES)
    return keys.find_orphan_keys(keys.BLOG_FOREIGN_KEYS, inputs.__getitem__)


DQ_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{fk.child}' AS child_column, missing_value, count(*) AS row_count
    FROM (SELECT {fk.child} AS missing_value FROM {fk.child.split(".")[0]})
    WHERE NOT EXISTS (FROM {fk.target.split(".")[0]} WHERE {fk.target} = missing_value)
          {"AND missing_value <> 0" if fk.optional else ""}
    GROUP BY missing_value""" for fk in keys.BLOG_FOREIGN_KEYS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the five blog tables."""
    return profile.compute_table_shapes(
        load_tables_by_name(spark, data_dir, *BLOG_TABLES)
    )


TABLE_SHAPE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {name})) AS column_count
    FROM {name}""" for name in BLOG_TABLES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five blog tables as a basis for writing rules."""
    return profile.profile_columns(load_tables_by_name(spark, data_dir, *BLOG_TABLES))


_METRICS_BY_TYPE = {
    "string": "count(*) FILTER ({0} = '') AS empty_count, max(length({0})) AS max_length",
    "bigint": "min({0}) AS min_value, max({0}) AS max_value",
    "timestamp_ntz": "min({0}) AS min_time, max({0}) AS max_time",
}

_COLUMN_METRICS = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           {_METRICS_BY_TYPE[data_type].format(name)}
    FROM {table}"""
    for table, fields in BLOG_FIELDS.items()
    for name, data_type in fields.items()
)

COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, row_count, null_count, distinct_count, empty_count, max_length,
       min_value, max_value, min_time, max_time
FROM ({_COLUMN_METRICS})
"""


def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ruleset for each blog table and evaluate each rule against the current data."""
    return suggestions.build_suggestion_report(
        load_tables_by_name(spark, data_dir, *BLOG_TABLES), AS_OF_TIME
    )

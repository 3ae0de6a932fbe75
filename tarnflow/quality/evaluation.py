"""Evaluate data quality rules at table, group or row level."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import filter_counts, with_exists_flag
from tarnflow.operators.sizing import materialize_for_size_stats
from tarnflow.quality.rules import (
    ColumnCount,
    ColumnValues,
    IsComplete,
    IsPrimaryKey,
    ReferentialIntegrity,
    RowCount,
    RowCountMatch,
    RowRule,
    Rule,
)
from tarnflow.schemas import quoted

# Resolves a table name referenced by a rule to a DataFrame, e.g. ``spark.table``.
TableLookup = Callable[[str], DataFrame]


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    get_table: TableLookup,
    as_of: datetime,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per rule: ``rule_id``, ``rule``, ``column_name``, ``metric`` and ``passed``.

    All value-level rules share one scan. Each primary or foreign key rule adds a scan of its own
    columns, pre-aggregated before the shuffle. A ratio over zero rows is null and fails the rule.

    With ``by``, only row-level rules are evaluated, per group and with their original ids. The
    results then start with the grouping columns and each group's ``row_count``.
    """
    rules_by_id = {
        rule_id: rule
        for rule_id, rule in enumerate(rules, start=1)
        if isinstance(rule, RowRule) or not by
    }
    if not rules_by_id:
        raise ValueError("There are no rules to evaluate")
    partial_counts = union_all(
        _compute_partial_counts(df, rules_by_id, get_table, as_of, by)
    )
    totals = partial_counts.groupBy(*by).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in partial_counts.columns
            if name not in by
        )
    )
    results = []
    for rule_id, rule in rules_by_id.items():
        metric = _build_metric_expr(
            rule, F.col(_rule_count_alias(rule_id)), len(df.columns)
        ).cast("double")
        results.append(
            F.struct(
                F.lit(rule_id).alias("rule_id"),
                F.lit(rule.kind).alias("rule"),
                F.lit(rule.column_name).cast("string").alias("column_name"),
                metric.alias("metric"),
                rule.expected.hold_for(metric, as_of).alias("passed"),
            )
        )
    group_cols = [*by, F.col("_rows").alias("row_count")] if by else []
    return totals.select(*group_cols, F.inline(F.array(*results)))


def evaluate_tables(
    rulesets: Mapping[str, Sequence[Rule]], get_table: TableLookup, as_of: datetime
) -> DataFrame:
    """Evaluate each table's ruleset, adding ``table_name`` and numbering rules across tables."""
    results, rule_id_offset = [], 0
    for name, rules in rulesets.items():
        results.append(
            evaluate(get_table(name), rules, get_table, as_of).select(
                (F.col("rule_id") + rule_id_offset).alias("rule_id"),
                F.lit(name).alias("table_name"),
                "rule",
                "column_name",
                "metric",
                "passed",
            )
        )
        rule_id_offset += len(rules)
    return union_all(results)


def flag_rows(
    df: DataFrame, rules: Sequence[Rule], get_table: TableLookup, as_of: datetime
) -> DataFrame:
    """Add ``failed_rules``, the ascending ids of the row-level rules that each row violates."""
    flagged_df, failures = df, []
    for rule_id, rule in enumerate(rules, start=1):
        flag_name = _rule_count_alias(rule_id)
        if isinstance(rule, IsPrimaryKey):
            duplicate_keys = (
                _count_rows(df, rule.key).where("_rows > 1").select(*rule.key)
            )
            flagged_df = with_exists_flag(
                flagged_df, materialize_for_size_stats(duplicate_keys), flag_name
            )
            is_valid = F.least(~F.col(flag_name), *map(F.isnotnull, rule.key))
        elif isinstance(rule, ReferentialIntegrity):
            flagged_df = with_exists_flag(
                flagged_df, _select_referenced_values(df, rule, get_table), flag_name
            )
            is_valid = F.col(flag_name) | rule.is_waived()
        elif isinstance(rule, RowRule):
            is_valid = _build_value_predicate(df, rule, as_of)
        else:
            continue
        failures.append(F.when(~is_valid, rule_id))
    failed_rules = F.array_compact(F.array(*failures)).cast("array<int>")
    return flagged_df.select(
        *map(quoted, df.columns), failed_rules.alias("failed_rules")
    )


def _rule_count_alias(rule_id: int) -> str:
    return f"_rule_{rule_id}"


def _count_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*dict.fromkeys(by)).agg(F.count("*").alias("_rows"))


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]


def _select_referenced_values(
    df: DataFrame, rule: ReferentialIntegrity, get_table: TableLookup
) -> DataFrame:
    target = F.col(rule.target)
    if _get_column_type(df, rule.column) == "string":
        target = target.cast("string")
    return get_table(rule.table).select(target.alias(rule.column))


def _build_value_predicate(
    df: DataFrame, rule: IsComplete | ColumnValues, as_of: datetime
) -> Column:
    value = F.col(rule.column)
    if isinstance(rule, IsComplete):
        return value.isNotNull()
    dtype = _get_column_type(df, rule.column)
    # Malformed values make schema inference choose string. They should fail the rule, not the job.
    if dtype == "string":
        dtype = "timestamp_ntz" if rule.allowed.are_times else "double"
        value = value.try_cast(dtype)
    in_range = rule.allowed.hold_for(value, as_of)
    return in_range & ~F.isnan(value) if dtype in ("float", "double") else in_range


def _compute_partial_counts(
    df: DataFrame,
    rules_by_id: Mapping[int, Rule],
    get_table: TableLookup,
    as_of: datetime,
    by: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield partial aggregates that sum, per group, to ``_rows`` and to each rule's count."""
    shared_aggs = [F.count("*").alias("_rows")]
    for rule_id, rule in rules_by_id.items():
        count_col = F.col("_rows").alias(_rule_count_alias(rule_id))
        if isinstance(rule, RowCountMatch):
            yield _count_rows(get_table(rule.table), []).select(count_col)
        elif isinstance(rule, IsPrimaryKey):
            key_counts = _count_rows(df.dropna(subset=rule.key), [*by, *rule.key])
            yield key_counts.where("_rows = 1").select(*by, count_col)
        elif isinstance(rule, ReferentialIntegrity):
            value_counts = _count_rows(df.where(~rule.is_waived()), [*by, rule.column])
            referenced_values = _select_referenced_values(df, rule, get_table)
            yield filter_counts(value_counts, referenced_values, "left_semi").select(
                *by, count_col
            )
            shared_aggs.append(
                F.count_if(rule.is_waived()).alias(_rule_count_alias(rule_id))
            )
        elif isinstance(rule, RowRule):
            shared_aggs.append(
                F.count_if(_build_value_predicate(df, rule, as_of)).alias(
                    _rule_count_alias(rule_id)
                )
            )
    yield df.groupBy(*by).agg(*shared_aggs)


def _build_metric_expr(rule: Rule, count_col: Column, num_columns: int) -> Column:
    if isinstance(rule, ColumnCount):
        return F.lit(num_columns)
    if isinstance(rule, RowCount):
        return F.col("_rows")
    if isinstance(rule, RowCountMatch):
        return F.try_divide("_rows", count_col)
    return F.try_divide(count_col, "_rows")

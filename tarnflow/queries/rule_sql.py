"""DuckDB SQL for the data quality rules, defined independently of the Spark rule objects."""

from collections.abc import Iterable
from typing import NamedTuple

from tarnflow.queries import sql_parts
from tarnflow.queries.inputs import AS_OF_TIME

_POSTS = "silver_posts"
_STATISTICS = "silver_statistics_pages"
_NOT_FUTURE = f"<= TIMESTAMP '{AS_OF_TIME}'"


class _RowRule(NamedTuple):
    """A row-level rule whose ``condition`` is a SQL predicate on the table aliased as ``t``."""

    table: str
    kind: str
    column: str
    condition: str
    threshold: float = 1


def _build_completeness_rules(table: str, *columns: str) -> list[_RowRule]:
    return [
        _RowRule(table, "IsComplete", column, f"{column} IS NOT NULL")
        for column in columns
    ]


def _values(table: str, column: str, comparison: str) -> _RowRule:
    return _RowRule(table, "ColumnValues", column, f"{column} {comparison}")


def _key(table: str, columns: str) -> _RowRule:
    is_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns.split(","))
    is_unique = f"count(*) OVER (PARTITION BY {columns}) = 1"
    return _RowRule(table, "IsPrimaryKey", columns, f"{is_not_null} AND {is_unique}")


def _build_foreign_key_rule(table: str, column: str, target: str) -> _RowRule:
    exists = f"EXISTS (FROM {target.split('.')[0]} WHERE {target} = t.{column})"
    return _RowRule(table, "ReferentialIntegrity", column, exists, threshold=0.9)


def _build_date_part_rules(table: str, column: str) -> list[_RowRule]:
    comparisons = {
        f"{column}_todate": _NOT_FUTURE,
        f"{column}_year": ">= 2021",
        f"{column}_month": "BETWEEN 1 AND 12",
        f"{column}_day": "BETWEEN 1 AND 31",
    }
    return [
        rule
        for name, comparison in comparisons.items()
        for rule in (
            *_build_completeness_rules(table, name),
            _values(table, name, comparison),
        )
    ]


def _build_pass_rate_sql(rules: Iterable[_RowRule], first_id: int) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT {rule_id} AS rule_id, '{rule.table}' AS table_name, '{rule.kind}' AS rule,
               '{rule.column}' AS column_name, avg(coalesce(met, false)::INT) AS metric,
               coalesce(metric >= {rule.threshold}, false) AS passed
        FROM (SELECT {rule.condition} AS met FROM {rule.table} t)"""
        for rule_id, rule in enumerate(rules, first_id)
    )


def _build_silver_results_sql(
    dataset: str, column_count: int, rules: Iterable[_RowRule]
) -> str:
    table = f"silver_{dataset}"
    return f"""
        WITH {sql_parts.SILVER_POSTS}, {sql_parts.SILVER_STATISTICS}
        {_build_pass_rate_sql(rules, first_id=4)}
        UNION ALL SELECT 1, '{table}', 'ColumnCount', NULL, {column_count}, true
        UNION ALL SELECT 2, '{table}', 'RowCount', NULL, count(*), count(*) > 0 FROM {table}
        UNION ALL SELECT 3, '{table}', 'RowCountMatch', NULL,
                         count(*) / (SELECT nullif(count(*), 0) FROM {dataset}),
                         count(*) > 0 AND count(*) = (SELECT count(*) FROM {dataset})
                  FROM {table}"""


_POSTS_RULES = (
    _key(_POSTS, "id"),
    *_build_completeness_rules(
        _POSTS, "post_date", "post_title", "post_status", "post_modified", "post_parent"
    ),
    _values(_POSTS, "post_parent", ">= 0"),
    *_build_completeness_rules(_POSTS, "post_type"),
    *_build_date_part_rules(_POSTS, "post_date"),
    *_build_date_part_rules(_POSTS, "post_modified"),
)
_STATISTICS_RULES = (
    _key(_STATISTICS, "page_id"),
    *_build_completeness_rules(_STATISTICS, "uri", "type", "date"),
    _values(_STATISTICS, "date_todate", _NOT_FUTURE),
    *_build_completeness_rules(_STATISTICS, "count"),
    _values(_STATISTICS, "count", "BETWEEN 1 AND 999"),
    *_build_completeness_rules(_STATISTICS, "id"),
    _build_foreign_key_rule(_STATISTICS, "id", "posts.id"),
    *_build_date_part_rules(_STATISTICS, "date"),
)
_TAXONOMY_RULES = (
    _key("terms", "term_id"),
    *_build_completeness_rules("terms", "name"),
    _key("terms", "slug"),
    _key("term_taxonomy", "term_taxonomy_id"),
    _values("term_taxonomy", "parent", ">= 0"),
    _build_foreign_key_rule("term_taxonomy", "term_id", "terms.term_id"),
    _key("term_relationship", "object_id,term_taxonomy_id"),
    _build_foreign_key_rule("term_relationship", "object_id", "posts.id"),
    _build_foreign_key_rule(
        "term_relationship", "term_taxonomy_id", "term_taxonomy.term_taxonomy_id"
    ),
)

POSTS_RESULTS = _build_silver_results_sql("posts", 15, _POSTS_RULES)
STATISTICS_RESULTS = _build_silver_results_sql(
    "statistics_pages", 10, _STATISTICS_RULES
)
TAXONOMY_RESULTS = _build_pass_rate_sql(_TAXONOMY_RULES, first_id=1)

_FAILED_RULE_EXPRS = ", ".join(
    f"CASE WHEN ({rule.condition}) IS NOT TRUE THEN {rule_id} END"
    for rule_id, rule in enumerate(_STATISTICS_RULES, 4)
)

FLAGGED_STATISTICS = f"""{sql_parts.SILVER_STATISTICS},
flagged AS (
    SELECT page_id, uri, type, date, count, id,
           list_sort(list_distinct([{_FAILED_RULE_EXPRS}])) AS failed_rules
    FROM silver_statistics_pages t)"""

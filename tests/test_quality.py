"""Tests for each data quality rule type on passing and failing input, and for rule suggestions."""

from datetime import datetime, timedelta

import pytest

from tarnflow.plans import silver
from tarnflow.quality import rulesets
from tarnflow.quality.evaluation import evaluate, flag_rows
from tarnflow.quality.rules import (
    Bounds,
    ColumnCount,
    ColumnValues,
    IsComplete,
    IsPrimaryKey,
    ReferentialIntegrity,
    RowCount,
    RowCountMatch,
    exactly,
    rule_to_json,
    rules_from_json,
)
from tarnflow.quality.suggestions import suggest_rules
from tarnflow.queries.quality import (
    dq_column_count,
    dq_row_count_match,
    dq_rule_suggestions,
)
from tarnflow.session import create_local_dataframe
from tests.support import rows, sample_dir

NOW = datetime(2026, 1, 1)
REFERENTIAL_INTEGRITY_RULE = ReferentialIntegrity(
    "v", "other", "v", expected=rulesets.REFERENTIAL_INTEGRITY_BOUNDS
)


def column(spark, values, data_type="bigint"):
    return create_local_dataframe(
        spark, [(value,) for value in values], f"v {data_type}"
    )


@pytest.mark.parametrize(
    ("rule", "values", "metric", "passed"),
    [
        (ColumnCount(expected=exactly(1)), [], 1, True),
        (ColumnCount(expected=exactly(2)), [], 1, False),
        (RowCount(expected=Bounds(above=0)), [None], 1, True),
        (RowCount(expected=Bounds(above=0)), [], 0, False),
        (RowCountMatch("other"), [7, 8, 9], 1, True),
        (RowCountMatch("other"), [], 0, False),
        (IsPrimaryKey("v"), [1, 2], 1, True),
        (IsPrimaryKey("v"), [1, 1, 2, None], 0.25, False),
        (IsComplete("v"), [0], 1, True),
        (IsComplete("v"), [0, None], 0.5, False),
        (IsComplete("v"), [], None, False),
        (ColumnValues("v", rulesets.YEAR_BOUNDS), [2021, 2020], 0.5, False),
        (ColumnValues("v", rulesets.MONTH_BOUNDS), [1, 12], 1, True),
        (ColumnValues("v", rulesets.MONTH_BOUNDS), [0, 13, None], 0, False),
        (REFERENTIAL_INTEGRITY_RULE, [1] * 9 + [5], 0.9, True),
        (REFERENTIAL_INTEGRITY_RULE, [1] * 8 + [5, None], 0.8, False),
    ],
)
def test_rule_metric_and_pass_status(spark, rule, values, metric, passed):
    tables = {"other": column(spark, [1, 1, None])}
    result = evaluate(column(spark, values), [rule], tables.__getitem__, NOW).first()
    assert (result.metric, result.passed) == (metric, passed)


@pytest.mark.parametrize(
    ("rule", "data_type", "good", "bad"),
    [
        (IsComplete("v"), "string", "", None),
        (ColumnValues("v", rulesets.VIEW_COUNT_BOUNDS), "string", "7", "n/a"),
        (ColumnValues("v", rulesets.NOT_FUTURE), "string", "2025-01-01", "soon"),
        (REFERENTIAL_INTEGRITY_RULE, "string", "1", "none"),
        (ColumnValues("V", rulesets.NON_NEGATIVE), "double", 0.0, float("nan")),
        (
            ColumnValues("v", rulesets.NOT_FUTURE),
            "timestamp_ntz",
            NOW,
            NOW + timedelta.resolution,
        ),
    ],
)
def test_failing_rows_are_flagged_with_rule_id(spark, rule, data_type, good, bad):
    df = column(spark, [good, bad], data_type)
    tables = {"other": column(spark, [1])}
    flagged_df = flag_rows(df, [RowCount(), rule], tables.__getitem__, NOW)
    assert [row.failed_rules for row in flagged_df.collect()] == [[], [2]]


def test_primary_key_uniqueness_is_checked_per_group(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 1), (None, 2), (None, 2)], "part string, v int"
    )
    results_df = evaluate(
        df, [RowCount(), IsPrimaryKey("v")], spark.table, NOW, by=["part"]
    )
    status_df = results_df.select("part", "rule_id", "passed")
    assert rows(status_df) == [("a", 2, True), ("b", 2, True), (None, 2, False)]


def test_referential_integrity_deduplicates_equivalent_parent_keys(spark):
    tables = {"other": column(spark, ["1", "01"], "string")}
    assert (
        evaluate(
            column(spark, [1, 5]), [REFERENTIAL_INTEGRITY_RULE], tables.__getitem__, NOW
        )
        .first()
        .metric
        == 0.5
    )


def test_rulesets_round_trip_through_json():
    for rules in (rulesets.SILVER_RULESETS | rulesets.TAXONOMY_RULESETS).values():
        assert rules_from_json(f"[{','.join(map(rule_to_json, rules))}]") == list(rules)
    with pytest.raises(ValueError, match="Unknown rule 'IsPretty'"):
        rules_from_json('[{"rule": "IsPretty"}]')


def test_suggestions_detect_primary_and_foreign_keys_in_blog_tables(spark):
    suggestions = dq_rule_suggestions(spark, sample_dir("sf0.01")).collect()
    rules = [
        (row.table_name, *rules_from_json(f"[{row.definition}]")) for row in suggestions
    ]
    assert {
        table: rule.column for table, rule in rules if isinstance(rule, IsPrimaryKey)
    } == {
        "posts": "id",
        "statistics_pages": "page_id",
        "terms": "term_id",
        "term_taxonomy": "term_taxonomy_id",
        "term_relationship": "object_id,term_taxonomy_id",
    }
    assert {
        (t, r.column, r.table) for t, r in rules if isinstance(r, ReferentialIntegrity)
    } == {
        ("posts", "post_parent", "posts"),
        ("term_taxonomy", "parent", "terms"),
        ("statistics_pages", "id", "posts"),
        ("term_taxonomy", "term_id", "terms"),
        ("term_relationship", "object_id", "posts"),
        ("term_relationship", "term_taxonomy_id", "term_taxonomy"),
    }
    assert {row.rule for row in suggestions if not row.passed} <= {"IsPrimaryKey"}


def test_suggestions_tolerate_a_few_invalid_rows(spark):
    orders = [(1000 + n, n % 20, 1 + n % 3 * 100, None) for n in range(398)]
    orders += [orders[0], (2000, 77, 10**9, "note")]
    tables = {
        "orders": create_local_dataframe(
            spark, orders, "id bigint, buyer bigint, amount bigint, note string"
        ),
        "buyers": column(spark, range(20)),
    }
    assert suggest_rules(tables)["orders"] == [
        ColumnCount(expected=exactly(4)),
        RowCount(expected=Bounds(above=0)),
        IsPrimaryKey("id"),
        IsComplete("id"),
        IsComplete("buyer"),
        ReferentialIntegrity("buyer", "buyers", "v", expected=Bounds(at_least=0.98)),
        IsComplete("amount"),
        ColumnValues(
            "amount", Bounds(at_least=1, at_most=201), expected=Bounds(at_least=0.98)
        ),
    ]


def test_suggestions_detect_keys_in_any_column_and_omit_id_upper_bounds(spark):
    numbers_df = spark.range(400)
    tables = {
        "tags": numbers_df.selectExpr(
            "'x' AS name", "string(id) AS slug", "id + 1000 AS id"
        ),
        "grid": numbers_df.selectExpr(
            "id % 2 AS a", "-7 AS user_id", "hex(id DIV 2) AS b"
        ),
    }
    suggestions = suggest_rules(tables)
    assert (
        IsPrimaryKey("id") in suggestions["tags"]
        and IsPrimaryKey("a,b") in suggestions["grid"]
    )
    bounds = [
        rule.allowed for rule in suggestions["grid"] if isinstance(rule, ColumnValues)
    ]
    assert bounds == [Bounds(at_least=-7)]


def test_row_count_match_fails_when_silver_write_drops_rows(
    spark, odd_dir, monkeypatch
):
    replace_table = silver.replace_table

    def replace_with_subset(df, path, allow_empty):
        return replace_table(df.limit(5), path)

    monkeypatch.setattr(silver, "replace_table", replace_with_subset)
    assert [row.passed for row in dq_row_count_match(spark, odd_dir).collect()] == [
        False,
        False,
    ]
    monkeypatch.delattr(silver, "replace_table")
    assert [row.passed for row in dq_column_count(spark, odd_dir).collect()] == [
        True,
        True,
    ]


def test_only_count_rules_are_suggested_for_empty_or_all_null_tables(spark):
    tables = {"empty": column(spark, []), "blank": column(spark, [None], "string")}
    kinds = {
        name: [rule.kind for rule in rules]
        for name, rules in suggest_rules(tables).items()
    }
    assert kinds == {"empty": ["ColumnCount"], "blank": ["ColumnCount", "RowCount"]}

"""Tests for physical plan properties that affect performance on large tables."""

import re
from unittest.mock import patch

import pytest

from tarnflow.plans import gold, library_exports, silver
from tarnflow.quality.evaluation import evaluate
from tarnflow.quality.keys import ForeignKey, find_orphan_keys
from tarnflow.quality.rules import ColumnValues, IsComplete, ReferentialIntegrity
from tarnflow.quality.rulesets import SILVER_POSTS_RULES
from tarnflow.quality.sketches import estimate_key_metrics
from tarnflow.queries import get_all_queries
from tarnflow.queries.inputs import AS_OF_TIME, load_cleaned_traffic, table
from tarnflow.session import scoped_settings

QUERIES = get_all_queries()


def get_physical_plan(df):
    with scoped_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_gold_pushes_down_filters_and_prunes_columns(spark, odd_dir):
    plan = get_physical_plan(
        gold.build_post_statistics(*load_cleaned_traffic(spark, odd_dir))
    )
    assert "StringStartsWith(post_type,post)" in plan
    assert not re.search(r"ReadSchema: .*\b(uri|guid|post_modified):", plan)


@pytest.mark.parametrize("dataset", silver.RECIPES)
def test_cleaning_does_not_shuffle(spark, odd_dir, dataset):
    assert "Exchange" not in get_physical_plan(
        silver.clean(dataset, table(spark, odd_dir, dataset))
    )


def test_value_rules_share_one_scan(spark, odd_dir):
    rules = [
        rule
        for rule in SILVER_POSTS_RULES
        if isinstance(rule, IsComplete | ColumnValues)
    ]
    posts, _ = load_cleaned_traffic(spark, odd_dir)
    assert (
        get_physical_plan(evaluate(posts, rules, spark.table, AS_OF_TIME)).count(
            "FileScan"
        )
        == 1
    )


def link_rule(views, posts):
    rules = [ReferentialIntegrity("id", "posts", "id")]
    tables = {"posts": posts}
    return evaluate(views, rules, tables.__getitem__, AS_OF_TIME, ["date"]).select(
        "metric"
    )


def linked_share(views, posts):
    return estimate_key_metrics(views, posts).select("linked_share")


def orphan_rows(views, posts):
    tables = {"views": views, "posts": posts}
    return find_orphan_keys(
        [ForeignKey("views.id", "posts.id")], tables.__getitem__
    ).select("row_count")


@pytest.mark.parametrize(
    ("check", "expected"), [(link_rule, 0.9), (linked_share, 0.9), (orphan_rows, 2000)]
)
def test_foreign_keys_are_aggregated_before_shuffle(spark, capsys, check, expected):
    views = spark.range(20_000).selectExpr(
        "id AS page_id",
        "IF(id % 10 = 0, 7L, 1L) AS id",
        "TIMESTAMP_NTZ '2025-06-01' AS date",
    )
    # Posts qualify for a broadcast join at planning time, but not under the AQE runtime threshold.
    with scoped_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = check(views, spark.range(10).selectExpr("id % 5 AS id"))
        assert result_df.collect() == [(expected,)]
    result_df.explain("formatted")
    shuffle_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_counts)) < 100


@pytest.mark.parametrize("name", ["failure_alerts", "infer_types", "schema_drift"])
def test_json_is_parsed_once(spark, odd_dir, name):
    assert get_physical_plan(QUERIES[name](spark, odd_dir)).count("from_json(") == 1


def test_exports_are_repartitioned_before_exploding_into_tracks(spark, lake, odd_dir):
    files = library_exports.get_latest_files(table(spark, odd_dir, "object_contents"))
    with patch.object(
        library_exports, "store", wraps=library_exports.store
    ) as store_spy:
        tracks = library_exports.ingest(
            lake, table(spark, odd_dir, "object_events"), files
        )
    after_shuffle, before_shuffle = get_physical_plan(
        store_spy.call_args.args[0]
    ).split("Exchange")
    assert "posexplode" in after_shuffle and "posexplode" not in before_shuffle
    assert tracks.columns[-2:] == ["other_fields", "export_month"]


def test_monthly_plays_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, odd_dir
):
    before_shuffle = get_physical_plan(
        QUERIES["library_monthly_plays"](spark, odd_dir)
    ).split("Exchange")[-1]
    assert re.search(
        r"partial_max_by\(struct\(artist, \S+, plays, [^,]+\),", before_shuffle
    )


def test_rank_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(QUERIES["top_posts_monthly"](spark, odd_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dq_evaluate_ruleset",
        "dq_orphan_keys",
        "column_profile",
        "posts_snapshot_diff",
        "vehicle_changes",
        "views_by_revision",
        "view_spikes",
        "dq_volume_anomalies",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, odd_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)

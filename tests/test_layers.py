"""Tests for what the layer jobs write and what they preserve. Malformed JSON is synthetic."""

import json
from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tarnflow.operators.columns import MissingColumnsError
from tarnflow.plans import bronze, gates, gold, gold_upkeep, raw, silver, workflow
from tarnflow.plans.lake import Lake
from tarnflow.queries import layers, raw_layer, recovery
from tarnflow.queries.inputs import (
    AS_OF_TIME,
    load_cleaned_traffic,
    tables,
    load_tables_by_name,
)
from tarnflow.schemas import API_FIELDS, STATISTICS_FIELDS
from tarnflow.sources import writers
from tarnflow.sources.writers import append_parquet
from tests.support import assert_matches_sql, failing, rows

DAY = datetime(2025, 6, 1)
POST = {"id": 1, "post_type": "post", "post_date": "2025-01-02 03:04:05"}


def report(lake, name):
    return lake.spark.read.parquet(lake.report_path(name))


def get_parquet_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def extraction(table, run_id, day, **bodies):
    """Build the input tables for a single-site extraction run, with one response per dataset."""
    bodies_by_url = {f"h/{dataset}_x/": body for dataset, body in bodies.items()}
    run = {"run_id": run_id, "site": "s"}
    fetches = (
        {
            **run,
            "fetch_id": 10 * run_id + index,
            "url": url,
            "status": 200,
            "body": body,
        }
        for index, (url, body) in enumerate(bodies_by_url.items())
    )
    run_record = {
        **run,
        "started_at": DAY.replace(day=day),
        "endpoints": ",".join(bodies_by_url),
    }
    return table("extract_runs", run_record), table("api_fetches", *fetches)


def documents(table, **contents):
    objects = (
        {"path": f"blog_api/{index}/{name.rstrip('_')}.json", "content": content}
        for index, (name, content) in enumerate(contents.items())
    )
    return bronze.list_documents(table("raw_objects", *objects))


def test_raw_ingest_preserves_documents_on_failed_endpoints_stale_runs_and_reruns(
    lake, table
):
    latest_run = extraction(table, 2, 20, posts=' [\n"new"] ', terms="[]")
    for run in (
        extraction(table, 1, 10, posts='["first"]', terms='["kept"]'),
        latest_run,
        extraction(table, 3, 5, posts='["stale"]'),
        latest_run,
    ):
        raw.ingest(lake, *run)
    assert rows(raw.read_landed_documents(lake)) == [
        ("blog_api/s/posts/posts.json", "posts", ' [\n"new"] '),
        ("blog_api/s/terms/terms.json", "terms", '["kept"]'),
    ]


def test_bronze_keeps_all_records_and_fields_and_infers_types(lake, table):
    first = {
        "n": "1",
        "rate": 1,
        "date": "2025-06-01",
        "born": "2025-06-01",
        "bot": True,
        "x": None,
    }
    second = {"n": -2, "rate": "1.5", "N": "1d", "a.b": [1], "": 0}
    contents = {
        "visits": json.dumps([first, first]),
        "visits_": json.dumps([second]),
        "visits__": "[{",
    }
    bronze.convert_documents(lake, documents(table, **contents))
    bronze_df = lake.read("bronze", "visits")
    assert dict(bronze_df.dtypes) == {
        **{"n": "bigint", "rate": "double", "date": "timestamp_ntz", "born": "string"},
        **{
            "bot": "boolean",
            "x": "string",
            "N_2": "string",
            "a.b": "string",
            "_2": "bigint",
        },
    }
    expected = [
        (-2, 1.5, None, None, "1d", "[1]"),
        *[(1, 1.0, DAY, True, None, None)] * 2,
    ]
    assert (
        rows(bronze_df.select("n", "rate", "date", "bot", "N_2", "`a.b`")) == expected
    )


def test_bronze_preserves_table_when_dataset_has_no_valid_documents(lake, table):
    bronze.convert_documents(
        lake, documents(table, posts='[{"a": 1}]', terms='[{"a": 1}]')
    )
    bronze.convert_documents(lake, documents(table, posts='[{"b": 2}]', terms="[]"))
    assert [rows(lake.read("bronze", name)) for name in ("posts", "terms")] == [
        [(2,)],
        [(1,)],
    ]
    outcomes_df = report(lake, "bronze_outcomes").select("dataset", "reason")
    assert rows(outcomes_df) == [("posts", None), ("terms", "empty")]


def test_bronze_preserves_duplicate_keys_and_numeric_literals_as_text(lake, table):
    content = '[{"v": {"k": 1, "k": 2}}, {"v": 1.50}, {"v": 1e3}, {"v": 1e999}]'
    assert (
        bronze.convert_documents(lake, documents(table, odd=content)).first().row_count
        == 4
    )
    assert rows(lake.read("bronze", "odd")) == [
        ("1.50",),
        ("1e3",),
        ("1e999",),
        ('{"k":1,"k":2}',),
    ]


def test_datasets_with_same_schema_are_written_in_one_job(lake, table, monkeypatch):
    jobs, replace_tables = [], writers.replace_tables
    monkeypatch.setattr(
        writers, "replace_tables", lambda *args: jobs.append(replace_tables(*args))
    )
    bronze.convert_documents(
        lake, documents(table, **{f"d{n}": f'[{{"table": {n}}}]' for n in range(150)})
    )
    assert len(jobs) == 1 and len(lake.datasets("bronze")) == 150
    assert lake.read("bronze", "d77").first().asDict() == {"table": 77}


def test_bronze_reports_empty_files_missing_data_and_failed_writes(
    spark, lake, table, tmp_path
):
    bronze.convert_documents(lake, documents(table, posts='[{"a": 1}]'))
    (tmp_path / "raw").mkdir()
    for name, content in {
        "posts": '[{"a": 2}]',
        "_twin": '[{"a": 3}]',
        "terms": "",
    }.items():
        (tmp_path / "raw" / f"{name}.json").write_text(content)

    def fail_on_posts(records_df):
        return records_df.where("assert_true(dataset != 'posts' OR rand() > 1) IS NULL")

    documents_df = bronze.read_documents(spark, f"{tmp_path}/raw")
    outcomes_df = bronze.refresh(
        lake, documents_df, None, ["terms", "comments"], fail_on_posts
    )
    assert rows(outcomes_df.select("dataset", "reason")) == [
        ("_twin", None),
        ("comments", "missing"),
        ("posts", "write_failed"),
        ("terms", "unreadable"),
    ]
    assert [rows(lake.read("bronze", name)) for name in ("posts", "_twin")] == [
        [(1,)],
        [(3,)],
    ]
    assert rows(report(lake, "bronze_alerts").select("failed", "subject")) == [
        (3, "data_blog_api_bronze: Ran With Failures")
    ]


def test_unreadable_documents_are_quarantined(lake, table):
    documents_df = documents(table, good='[{"count": "x", "id": "7"}]', bad="[1]")
    records_df = bronze.read_with_declared_schema(
        documents_df, STATISTICS_FIELDS, lake.report_path("unreadable")
    )
    assert rows(records_df.select("count", "id", "bad_fields")) == [
        (None, 7, ["count"])
    ]
    assert rows(report(lake, "unreadable")) == [("blog_api/1/bad.json", "[1]")]


def test_scanning_missing_raw_layer_returns_empty_dataframe(spark, odd_dir, tmp_path):
    empty_df = raw_layer.json_scan_statistics(spark, str(tmp_path))
    assert empty_df.isEmpty()
    assert empty_df.dtypes == raw_layer.json_scan_statistics(spark, odd_dir).dtypes


def test_silver_preserves_table_on_empty_input_missing_columns_and_parse_errors(
    lake, table
):
    silver.publish(lake, "posts", table("posts", POST))
    assert not silver.publish(lake, "posts", table("posts")).replaced
    with pytest.raises(MissingColumnsError, match="guid"):
        silver.publish(lake, "posts", table("posts", POST).drop("guid"))
    with pytest.raises(Exception, match="Unparsable time text"):
        silver.publish(
            lake, "posts", table("posts", {"id": 2, "post_date": "soon"}), strict=True
        )
    assert rows(silver.read(lake, "posts").select("id", "post_date_day")) == [(1, 2)]


def test_silver_refresh_continues_after_failures_and_writes_one_alert(lake, table):
    terms_df = table("terms", {"term_id": 1})
    silver.publish(lake, "terms", terms_df)
    datasets = {"posts": table("posts", POST), "term_taxonomy": table("term_taxonomy")}
    bronze.load_tables(
        lake, {**datasets, "terms": terms_df.drop("term_group"), "tags": terms_df}
    )
    assert rows(silver.refresh(lake).select("dataset", "reason")) == [
        ("posts", None),
        ("tags", "unmapped"),
        ("term_taxonomy", "empty"),
        ("terms", "error"),
    ]
    assert lake.datasets("silver") == ["posts", "terms"]
    assert rows(report(lake, "silver_alerts").select("message")) == [
        ("data_blog_api_silver ran with 3 errors.  Please check logs.",)
    ]


def test_silver_refresh_counts_duplicate_and_null_rows_and_skips_empty_datasets(
    lake, table
):
    silver.publish(lake, "statistics_pages", table("statistics_pages", {"page_id": 1}))
    missing_column_df = table("terms").drop("term_group")
    datasets = {
        "posts": table("posts", POST, POST, {}),
        "statistics_pages": table("statistics_pages"),
        "tags": table("terms", {}, {}),
        "terms": missing_column_df,
        "visits": missing_column_df,
    }
    bronze.load_tables(lake, datasets)
    assert rows(silver.refresh(lake)) == [
        ("posts", True, None, 3, 20, 3, 15),
        ("statistics_pages", False, "empty", 0, 6, None, None),
        ("tags", False, "unmapped", 2, 4, None, None),
        ("terms", False, "empty", 0, 3, None, None),
        ("visits", False, "empty", 0, 3, None, None),
    ]
    assert lake.datasets("silver") == ["posts", "statistics_pages"]
    assert rows(silver.read(lake, "statistics_pages").select("page_id")) == [(1,)]


def test_medallion_restart_calls_count_once_per_output(spark, odd_dir):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "count", autospec=True, side_effect=df_class.count
    ) as count_spy:
        result_df = recovery.medallion_restart(spark, odd_dir)
    assert count_spy.call_count == 3
    assert_matches_sql(result_df, recovery.MEDALLION_RESTART_SQL, odd_dir)


def test_medallion_restart_counts_rows_added_to_skipped_stage(
    spark, odd_dir, table, monkeypatch
):
    run_stages = workflow.run_stages

    def run_stages_and_append_post(lake, stages):
        statuses = run_stages(lake, stages)
        append_parquet(
            silver.clean("posts", table("posts", POST)), lake.path("silver", "posts")
        )
        return statuses

    monkeypatch.setattr(workflow, "run_stages", run_stages_and_append_post)
    result_df = recovery.medallion_restart(spark, odd_dir)
    first, second = result_df.where("stage = 'silver'").orderBy("attempt").collect()
    assert (second.status, second.visible_rows) == ("skipped", first.visible_rows + 1)


def test_malformed_records_do_not_affect_valid_records_in_gold(lake, table):
    post = dict.fromkeys(API_FIELDS["posts"], "") | {"ID": 1, "post_type": "post"}
    valid_view = {"page_id": 1, "id": 1, "date": "2025-06-01", "count": "4"}
    views = [
        valid_view,
        {"page_id": 2, "id": 1, "date": "soon", "count": "n/a"},
        {"id": "none"},
    ]
    contents = {"posts": json.dumps([post]), "statistics_pages": json.dumps(views)}
    bronze.convert_documents(lake, documents(table, **contents))
    silver.refresh(lake)
    gold_df = gold.rebuild(lake).select(
        "statistics_id", "statistics_date", "statistics_count"
    )
    assert rows(gold_df) == [(1, DAY, 4), (2, None, None)]


def test_gold_publish_reads_silver_recursively_and_is_idempotent(
    spark, table, tmp_path
):
    append_parquet(silver.clean("posts", table("posts", POST)), f"{tmp_path}/posts/a/b")
    for page_id, directory in enumerate(["views", "views/later/still"]):
        views_df = table("statistics_pages", {"page_id": page_id, "id": 1})
        append_parquet(
            silver.clean("statistics_pages", views_df), f"{tmp_path}/{directory}"
        )
    for _ in range(2):
        gold.publish(
            spark, f"{tmp_path}/posts", f"{tmp_path}/views", f"{tmp_path}/gold"
        )
    gold_df = spark.read.parquet(f"{tmp_path}/gold")
    assert rows(gold_df.select("post_id", "statistics_id")) == [(1, 0), (1, 1)]


@pytest.fixture
def small_blog(table):
    return extraction(
        table,
        run_id=1,
        day=1,
        posts='[{"ID": "1", "id": "2", "post_type": "post", "post_title": "007"}]',
        statistics_pages='[{"page_id": 5, "id": 1, "count": "n/a", "date": "2025-06-01"}]',
        visits='[{"n": 1}]',
        terms="<html>",
    )


def test_workflow_writes_and_registers_every_layer_with_reports(
    spark, lake, small_blog
):
    result_df = workflow.run_workflow(
        spark, lake.root, AS_OF_TIME, *small_blog, lake.database, lake.run
    )
    actual_df = result_df.select(
        "post_id", "post_title", "statistics_date", "statistics_count"
    )
    assert rows(actual_df) == [(1, "007", DAY, None)]
    assert {entry.name for entry in spark.catalog.listTables(lake.database)} == {
        "bronze_posts",
        "bronze_statistics_pages",
        "bronze_visits",
        "silver_posts",
        "silver_statistics_pages",
        "gold_statistics_postname",
    }
    for stage, counts in {"raw": (4, 1), "bronze": (3, 0), "silver": (3, 1)}.items():
        assert rows(report(lake, f"{stage}_counts").select("total", "failed")) == [
            counts
        ]
        assert report(lake, f"{stage}_alerts").count() == counts[1]
    assert report(lake, "quality/silver_posts").count() == 27
    assert report(lake, "quality/silver_statistics_pages").count() == 20


def test_workflow_can_stop_on_failures_and_resume_in_another_database(
    spark, lake, small_blog
):
    attempt = partial(
        workflow.run_workflow, spark, lake.root, AS_OF_TIME, *small_blog, run="r"
    )
    with pytest.raises(workflow.StageFailed) as exc_info:
        attempt(lake.database, stop_on=workflow.StopOn(failed_endpoint=True))
    assert exc_info.value.statuses == {"raw": "failed"}
    with pytest.raises(workflow.StageFailed, match="quality"):
        attempt(lake.database, stop_on=workflow.StopOn(failed_rule=True))
    assert lake.datasets("gold") == []
    failures_df = report(Lake(spark, lake.root, run="r"), "failures")
    assert rows(failures_df.select("stage")) == [("quality",), ("raw",)]

    silver_mtimes = get_parquet_mtimes(f"{lake.root}/silver")
    assert attempt(f"{lake.database}_new").count() == 1
    assert get_parquet_mtimes(f"{lake.root}/silver") == silver_mtimes
    quality_df = report(Lake(spark, lake.root, run="r"), "quality/silver_posts")
    assert quality_df.where("rule = 'RowCount'").first().metric == 1


def make_update_batches(updates_df):
    """Return three batches: the newer updates, the older ones, then a replay of the newer ones."""
    is_newer = F.col("update_id") >= 75
    return [
        updates_df.where(is_newer),
        updates_df.where(~is_newer),
        updates_df.where(is_newer),
    ]


def test_statistics_upsert_handles_out_of_order_and_replayed_batches(
    spark, lake, odd_dir
):
    statistics_df, updates_df = tables(
        spark, odd_dir, "statistics_pages", "statistics_updates"
    )
    target_table = gold_upkeep.get_statistics_table(spark, lake.root)
    target_table.replace(gold_upkeep.mark_as_initial_load(statistics_df.distinct()))
    for batch_df in make_update_batches(updates_df):
        target_table.merge(batch_df)
    result_df = target_table.read().select(*STATISTICS_FIELDS, "update_id")
    assert_matches_sql(result_df, layers.STATISTICS_UPSERT_SQL, odd_dir)


def test_incremental_gold_matches_full_rebuild_without_rewriting_files(
    spark, lake, odd_dir
):
    posts_df, statistics_df = load_cleaned_traffic(spark, odd_dir)
    (updates_df,) = tables(spark, odd_dir, "statistics_updates")
    gold_table = gold_upkeep.IncrementalGold(spark, lake.root)
    gold_table.start(posts_df, statistics_df)
    initial_mtimes = get_parquet_mtimes(lake.root)
    for batch_df in make_update_batches(updates_df):
        gold_table.refresh(posts_df, batch_df)
    with pytest.raises(Exception, match="made to fail"):
        gold_table.refresh(posts_df, failing(updates_df))
    assert initial_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    assert_matches_sql(gold_table.read(), layers.GOLD_INCREMENTAL_REFRESH_SQL, odd_dir)


def test_overwriting_one_month_preserves_other_partitions(spark, lake, odd_dir):
    gold_df = gold.build_post_statistics(*load_cleaned_traffic(spark, odd_dir))
    gold_upkeep.append_months(gold_df, lake.root)
    initial_mtimes = get_parquet_mtimes(lake.root)
    gold_upkeep.replace_months(gold_df.where("statistics_date_month = 6"), lake.root)
    changed_files = initial_mtimes.items() ^ get_parquet_mtimes(lake.root).items()
    assert {file.parent.name for file, _ in changed_files} == {
        "statistics_date_month=6"
    }
    assert spark.read.parquet(lake.root).count() == gold_df.count()


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_compaction_drops_duplicates_and_merges_files(spark, lake, partition_by):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "nullif(id % 20, 3) AS n", "int(id % 2) AS part"
    )
    path = lake.path("gold", "numbers")
    for _ in range(2):
        append_parquet(df, path, partition_by)
    for _ in range(2):
        assert rows(gold_upkeep.compact(spark, path, partition_by)) == rows(
            df.distinct()
        )
    assert len(get_parquet_mtimes(path)) == (2 if partition_by else 1)


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_compaction_reduces_file_count_when_files_exceed_target_size(
    spark, lake, partition_by
):
    df = spark.range(0, 9000, 1, 1).withColumn("part", F.lit(1))
    for _ in range(2):
        append_parquet(df, lake.root, partition_by)
    compacted_df = gold_upkeep.compact(
        spark, lake.root, partition_by, target_file_bytes=999
    )
    assert compacted_df.count() == 9000
    assert len(get_parquet_mtimes(lake.root)) == 1


def test_union_of_valid_and_quarantined_rows_equals_input(spark, lake, odd_dir):
    valid_df, quarantined_df = gates.quarantine_statistics(
        lake, *load_cleaned_traffic(spark, odd_dir), AS_OF_TIME
    )
    source_df = load_tables_by_name(spark, odd_dir, "statistics_pages")[
        "statistics_pages"
    ]
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert rows(valid_df.union(quarantined_df.drop("failed_rules"))) == rows(source_df)


def test_quality_gate_publishes_only_passing_months_to_gold(spark, lake, odd_dir):
    months_df = gates.publish_passing_months(
        lake, *load_cleaned_traffic(spark, odd_dir), AS_OF_TIME
    )
    passing_months = rows(
        months_df.where("published AND gold_rows > 0").select("month")
    )
    gold_df = lake.read("gold", gold.GOLD_TABLE).select(
        F.trunc("statistics_date", "month")
    )
    assert (date(2023, 5, 1),) in passing_months and rows(
        gold_df.distinct()
    ) == passing_months
    assert report(lake, "quality_by_month").count() == 17 * months_df.count()

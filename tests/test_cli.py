"""End-to-end CLI tests using files on disk."""

import json

import pytest

from tarnflow.cli import main
from tarnflow.plans.gold_upkeep import get_statistics_table
from tarnflow.plans.vehicles import VehicleStore
from tarnflow.queries.layers import MEDALLION_END_TO_END_SQL, STATISTICS_UPSERT_SQL
from tarnflow.queries.vehicles import API_RECORD_INGEST_SQL
from tarnflow.schemas import API_FIELDS, STATISTICS_FIELDS
from tests.support import assert_matches_sql, rows, write_tables


def run(command):
    main(command.split())


def test_individual_jobs_load_raw_json_through_to_gold(spark, lake, tmp_path, capsys):
    post = dict.fromkeys(API_FIELDS["posts"], "") | {"ID": "7", "post_parent": "0"}
    post |= {"post_type": "post", "post_date": "2025-01-02 03:04:05"}
    page_view = {
        "page_id": "1",
        "uri": "/",
        "type": "post",
        "date": "2025-02-03",
        "count": "4",
        "id": "7",
    }
    for dataset, record in {"posts": post, "statistics_pages": page_view}.items():
        (tmp_path / "raw" / dataset).mkdir(parents=True)
        (tmp_path / "raw" / dataset / f"{dataset}.json").write_text(
            json.dumps([record], indent=2)
        )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '[{"rule": "ColumnValues", "column": "count", "allowed": {"below": 4}}]'
    )
    lake_args = f"--lake {lake.root} --database {lake.database}"
    silver_dir = f"{lake.root}/silver"

    run(f"bronze {lake_args} --raw {tmp_path}/raw")
    run(f"silver {lake_args} --strict")
    run(f"check silver_statistics_pages {lake_args} --must-pass")
    assert "ReferentialIntegrity" in capsys.readouterr().out
    with pytest.raises(RuntimeError, match="Quality rules failed"):
        run(
            f"check silver_statistics_pages {lake_args} --rules {rules_path} --must-pass"
        )
    input_args = (
        f"--posts {silver_dir}/posts --statistics {silver_dir}/statistics_pages"
    )
    run(f"gold {input_args} --output {tmp_path}/gold")
    run(f"compact --table {tmp_path}/gold")

    output_df = spark.read.parquet(f"{tmp_path}/gold")
    selected_df = output_df.select(
        "post_id", "post_date_day", "statistics_date_day", "statistics_count"
    )
    assert rows(selected_df) == [(7, 2, 3, 4)]


def test_workflow_command(spark, lake, odd_dir):
    input_args = (
        f"--runs {odd_dir}/extract_runs.parquet --fetches {odd_dir}/api_fetches.parquet"
    )
    run(
        f"workflow --lake {lake.root} --database {lake.database} {input_args} --as-of 2026-01-01"
    )
    assert_matches_sql(
        lake.table("gold_statistics_postname"), MEDALLION_END_TO_END_SQL, odd_dir
    )


def test_upsert_command(spark, odd_dir, tmp_path):
    initial_path, updates_path = (
        f"{odd_dir}/statistics_{name}.parquet" for name in ("pages", "updates")
    )
    run(
        f"upsert --table {tmp_path} --start-from {initial_path} --updates {updates_path}"
    )
    output_df = (
        get_statistics_table(spark, str(tmp_path))
        .read()
        .select(*STATISTICS_FIELDS, "update_id")
    )
    assert_matches_sql(output_df, STATISTICS_UPSERT_SQL, odd_dir)


def test_vehicles_command(spark, odd_dir, tmp_path):
    run(f"vehicles --responses {odd_dir}/vehicle_responses.parquet --folder {tmp_path}")
    output_df = VehicleStore(spark, str(tmp_path)).records.read()
    assert_matches_sql(output_df, API_RECORD_INGEST_SQL, odd_dir)


def test_library_command(spark, lake, tmp_path):
    key = "iTunes-2025-01-01.txt"
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket" / key).write_text("Name\tPlays\nSong\t3\n")
    detail = {"bucket": {"name": "b"}, "object": {"key": key}}
    event = {"event_id": 1, "detail_type": "Object Created", "detail": detail}
    data_dir = write_tables(tmp_path / "tables", object_events=[event])
    input_args = (
        f"--events {data_dir}/object_events.parquet --bucket b {tmp_path}/bucket"
    )
    run(f"library --lake {lake.root} {input_args}")
    assert rows(lake.read("bronze", "library_tracks").select("name", "plays")) == [
        ("Song", 3)
    ]


def test_stream_command_partitions_output_by_validity(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for index, key in enumerate(["iTunes-2025-01-01.txt", "cover.jpg"]):
        event = {
            "event_id": index,
            "detail_type": "Object Created",
            "detail": {"object": {"key": key}},
        }
        (tmp_path / "events" / f"{index}.json").write_text(json.dumps(event))
    run(
        f"stream key-validation --source {tmp_path}/events --format json --folder {tmp_path}/job"
    )
    for partition_value, event_id in {"true": 0, "false": 1}.items():
        output_df = spark.read.parquet(
            f"{tmp_path}/job/verdicts/valid={partition_value}"
        )
        assert rows(output_df.select("event_id")) == [(event_id,)]


def test_query_command_writes_output(spark, odd_dir, tmp_path):
    run(f"query table_shape --data {odd_dir} --output {tmp_path}/shapes")
    assert spark.read.parquet(f"{tmp_path}/shapes").count() == 5

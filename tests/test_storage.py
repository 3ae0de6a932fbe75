"""Tests for readers, writers, keyed tables, the catalog and scratch space."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarnflow import workspace
from tarnflow.operators.columns import MissingColumnsError
from tarnflow.plans.lake import encode_folder_name
from tarnflow.session import create_local_dataframe
from tarnflow.sources import catalog, filesystem, objects, readers, writers
from tarnflow.sources.keyed_table import KeyedTable
from tests.support import failing, rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "layer" / "table")


def test_table_can_be_overwritten_by_query_that_reads_it(spark, path):
    original_df = writers.store(spark.range(3), path)
    writers.store(original_df.where("id > 0"), path)
    assert rows(spark.read.parquet(path)) == [(1,), (2,)]
    footers = (pq.read_metadata(file) for file in Path(path).glob("*.parquet"))
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "SNAPPY"
    }


def test_overwrite_retains_previous_version_for_rollback(spark, path):
    writers.store(spark.range(3), path)
    writers.store(spark.range(1), path)
    (backup_dir,) = Path(path).parent.glob("_versions/table@*.old")
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_failed_or_empty_write_leaves_table_unchanged(spark, path):
    writers.store(spark.range(2), path)
    with pytest.raises(Exception, match="made to fail"):
        writers.store(failing(spark.range(5)), path)
    assert not writers.replace_table(spark.range(0), path, allow_empty=False).replaced
    assert rows(spark.read.parquet(path)) == [(0,), (1,)]


READERS = {
    "path": lambda lake: lake.read("silver", "numbers"),
    "listing": lambda lake: lake.spark.read.parquet(
        lake.path("silver", *lake.datasets("silver"))
    ),
    "catalog": lambda lake: lake.table("silver_numbers"),
}


@pytest.mark.parametrize("reader", READERS)
@pytest.mark.parametrize("write", [writers.replace_table, writers.replace_partitions])
def test_interrupt_at_any_rename_leaves_all_rows_readable(
    spark, lake, monkeypatch, reader, write
):
    path = lake.path("silver", "numbers")
    rename = filesystem.rename
    numbers_df = spark.range(0, 4, 1, 1).selectExpr("id", "int(id % 2) AS part")

    def write_version(version):
        write(
            numbers_df.withColumn("version", F.lit(version)),
            path,
            partition_by=["part"],
        )

    def rename_or_abort(remaining_renames, *args):
        if next(remaining_renames, None) is None:
            raise KeyboardInterrupt
        rename(*args)

    write_version(0)
    lake.register("silver")
    for max_renames in range(2 if write is writers.replace_table else 5):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(
                filesystem, "rename", partial(rename_or_abort, iter(range(max_renames)))
            )
            write_version(-1)
        spark.catalog.refreshTable(f"{lake.database}.silver_numbers")
        assert rows(READERS[reader](lake).select("id")) == rows(numbers_df.select("id"))
        write_version(max_renames)
        assert rows(spark.read.parquet(path).select("version")) == [(max_renames,)] * 4


def test_missing_input_reads_as_empty_only_when_requested(spark, path):
    assert readers.read_parquet(spark, path, if_missing="a int").dtypes == [
        ("a", "int")
    ]
    assert readers.read_json(spark, path, "a int").count() == 0
    with pytest.raises(AnalysisException):
        readers.read_parquet(spark, path)


def test_json_export_includes_null_fields_and_returns_status(spark, path):
    df = create_local_dataframe(spark, [(1, None)], "id bigint, text string")
    assert writers.export_json(df, path) and writers.export_json(df, path)
    assert not writers.export_json(failing(df), path)
    lines = [
        line
        for file in Path(path).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"id": 1, "text": None}]


def test_very_long_strings_round_trip_through_json(spark, path):
    long_text_df = spark.range(1).selectExpr("repeat(id, 21000000) AS text")
    stored_df = writers.store(long_text_df, path, "json")
    for df in (stored_df, readers.read_json(spark, path, "text string")):
        assert rows(df.select(F.length("text"))) == [(21_000_000,)]


def test_multiline_json_parses_per_file_and_raises_in_line_mode(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"a": 1}, {"a": 2}], indent=2))
    multiline_df = readers.read_json(
        spark, str(tmp_path), "a int", one_document_per_file=True
    )
    assert rows(multiline_df) == [(1,), (2,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        readers.read_json(spark, str(tmp_path), "a int").collect()


def test_objects_are_listed_with_relative_undecoded_paths(spark, tmp_path):
    (tmp_path / "copy of café").mkdir()
    for name in (
        "copy of café/a%20.json",
        "termsjson",
        "b.json.bak",
        "_c.json",
        ".c.json",
    ):
        (tmp_path / name).write_text("[]")
    (tmp_path / "empty.json").touch()
    objects_df = objects.read_objects(spark, str(tmp_path), "json").drop("modified_at")
    assert rows(objects_df) == [
        (".c.json", 2, b"[]"),
        ("_c.json", 2, b"[]"),
        ("copy of café/a%20.json", 2, b"[]"),
        ("empty.json", 0, b""),
        ("termsjson", 2, b"[]"),
    ]


def test_write_split_preserves_rows_when_condition_is_null(spark, path):
    df = create_local_dataframe(spark, [(1,), (2,), (None,)], "n int")
    matched_df, unmatched_df = writers.write_split(
        df, path, F.col("n") < 2, ("small", "other")
    )
    assert (rows(matched_df), rows(unmatched_df)) == ([(1,)], [(2,), (None,)])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_keyed_table_handles_late_data_replays_and_failed_writes(
    spark, path, file_format
):
    schema = "key string, version int, value string"
    table = KeyedTable(
        spark, path, schema, ["key"], ["version"], file_format, max_folders=3
    )
    assert rows(table.read()) == []
    batches = [
        [("a", 2, "x"), (None, 1, "n")],
        [("a", 1, "late"), ("b", 1, "y")],
        [(None, 2, None)],
    ]
    for batch_id, batch in enumerate([*batches, *batches[:2]]):
        table.upsert(
            create_local_dataframe(spark, batch, schema), label=f"load-{batch_id}"
        )
    with pytest.raises(Exception, match="made to fail"):
        table.merge(failing(create_local_dataframe(spark, [("a", 9, "lost")], schema)))

    assert rows(table.read()) == [("a", 2, "x"), ("b", 1, "y"), (None, 2, None)]
    lookup_keys_df = create_local_dataframe(
        spark, [("a",), (None,), ("c",)], "key string"
    )
    assert rows(table.lookup(lookup_keys_df)) == [("a", 2, "x"), (None, 2, None)]
    assert table.last_label() == "load-4"
    assert len(table.superseded_folders()) == 3


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, path):
    table = KeyedTable(
        spark, path, "id bigint, version int", ["id"], ["version"], max_folders=3
    )
    table.replace(spark.range(100_000).withColumn("version", F.lit(0)))
    for version in range(1, 7):
        table.upsert(spark.range(version, 8).withColumn("version", F.lit(version)))
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    base_dir, *delta_dirs = filesystem.list_folders(spark, path)
    assert base_dir not in superseded and len(set(delta_dirs) - superseded) <= 2
    assert rows(table.read().where("id < 9")) == [
        *((n, n) for n in range(7)),
        (7, 6),
        (8, 0),
    ]
    with pytest.raises(MissingColumnsError, match="version"):
        table.upsert(spark.range(1))


def test_keyed_table_does_not_list_historical_folders(spark, path, monkeypatch):
    table = KeyedTable(spark, path, "id bigint", ["id"], ["id"])
    for version in range(5000):
        Path(path, f"{version:010d}-0-full").mkdir(parents=True)
    table.upsert(spark.range(2), unique=True)
    monkeypatch.delattr(filesystem, "list_folders")
    table.replace(spark.range(3))
    assert (table.last_label(), table.read().count()) == ("full", 3)


def test_long_dataset_names_are_preserved(spark, lake):
    names = ["é" * 40, "é" * 41]
    for name in names:
        writers.store(spark.range(1), lake.path("bronze", name))
    assert sorted(lake.datasets("bronze")) == names


@pytest.mark.parametrize(
    "dataset", ["..", "_x", ".x", "a/b", "a*", "a=b", "%41", "曲" * 300]
)
def test_dataset_name_encoding_prevents_path_traversal_and_hidden_folders(dataset):
    name = encode_folder_name(dataset)
    assert len(name) <= 255 and not name.startswith(("_", "."))
    assert set(name).isdisjoint("/.*=[]{}?:")


def test_reregistering_picks_up_new_columns_and_partitions(spark, lake):
    writers.store(spark.range(2), lake.path("bronze", "terms"))
    writers.store(spark.range(5), lake.path("bronze", "Terms"))
    upper_table, lower_table = lake.register("bronze")
    assert (
        lower_table,
        lake.table(lower_table).count(),
        lake.table(upper_table).count(),
    ) == ("bronze_terms", 2, 5)

    evolved_df = spark.range(3).selectExpr("id", "int(id % 2) AS part")
    writers.store(evolved_df, lake.path("bronze", "terms"), partition_by=["part"])
    replace(lake, run="later").register("bronze")
    assert rows(lake.table("bronze_terms")) == rows(evolved_df)


def test_register_does_not_drop_managed_table(spark, lake):
    writers.store(spark.range(2), lake.path("bronze", "terms"))
    catalog.create_database(spark, lake.database, f"{lake.root}/elsewhere")
    spark.range(9).write.saveAsTable(f"{lake.database}.bronze_terms")
    with pytest.raises(ValueError, match="not an external table"):
        lake.register("bronze")
    assert lake.table("bronze_terms").count() == 9


def test_intermediate_tables_are_materialized_under_shared_root(spark):
    stored_df, metrics = workspace.materialize_with_metrics(
        spark.range(4), total=F.sum("id")
    )
    root = workspace.get_shared_root(spark).removeprefix("file:")
    assert metrics == {"total": 6}
    assert all(root in file for file in stored_df.inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.get_shared_root(session) == "hdfs:///shared"

"""Tests that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

from itertools import count
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarnflow.cli import STREAM_JOBS
from tarnflow.queries import streams
from tarnflow.queries.inputs import get_table_path, tables
from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.sources import writers
from tarnflow.streaming import job
from tarnflow.streaming.job import read_stream
from tarnflow.streaming.statistics import GoldAppend
from tests.support import to_arrow_table, assert_matches_sql, rows

SQL_DEFINITIONS = {
    "key-validation": streams.STREAM_VALIDATE_KEYS_SQL,
    "hourly-validation": streams.STREAM_VALIDATION_HOURLY_SQL,
    "upload-sessions": streams.STREAM_UPLOAD_SESSIONS_SQL,
    "upload-corrections": streams.STREAM_UPLOAD_CORRECTIONS_SQL,
    "vehicles": streams.STREAM_API_RECORD_INGEST_SQL,
    "bronze-statistics": streams.STREAM_RAW_TO_BRONZE_SQL,
    "gold-append": streams.STREAM_GOLD_APPEND_SQL,
    "daily-totals": streams.STREAM_DAILY_TOTALS_SQL,
    "quality-monitor": streams.STREAM_DQ_MONITOR_SQL,
}
NUM_FILES = 4


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_after_reordering_restarts_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, source_table, needs_posts = STREAM_JOBS[name]
    static_dfs = tables(spark, odd_dir, "posts") if needs_posts else []
    source_dir = tmp_path / "source"
    job_dir = tmp_path / "job"
    source_dir.mkdir()
    records = pq.read_table(get_table_path(odd_dir, source_table))
    row_order = Random(name).sample(range(len(records)), len(records))

    def write_files_and_run(*file_indices):
        for i in file_indices:
            pq.write_table(
                records.take(row_order[i::NUM_FILES]), source_dir / f"{i}.parquet"
            )
        stream = read_stream(
            spark, str(source_dir), TABLE_SCHEMAS[source_table], files_per_batch=1
        )
        return job_class(spark, str(job_dir), *static_dfs).catch_up(stream)

    assert write_files_and_run().isEmpty()
    assert not write_files_and_run(0).isEmpty()

    # Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch.
    write_files_and_run(1)
    for commit_file in ("1", ".1.crc"):
        (job_dir / "checkpoint" / "commits" / commit_file).unlink()
    write_files_and_run()

    # Simulate a mid-batch crash after the first output table has been written.
    publish, write_counter = writers.publish, count()

    def publish_once_then_fail(session, staged):
        completes_table = name == "gold-append" or "/live@" in staged
        if not completes_table or next(write_counter) == 0:
            publish(session, staged)
        if completes_table:
            raise OSError("stopped")

    if name == "key-validation":
        write_files_and_run(2)
    else:
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(writers, "publish", publish_once_then_fail)
            write_files_and_run(2)

    assert_matches_sql(write_files_and_run(3), SQL_DEFINITIONS[name], odd_dir)


@pytest.fixture
def append_to_gold(spark, table, tmp_path):
    """Ingest one batch of ``(page_id, id, count)`` rows per call; return those gold columns."""
    source_dir = tmp_path / "source"
    file_counter = count()
    source_dir.mkdir()
    post = {"id": 1, "post_type": "post"}
    posts = table("posts", post, post, {"id": 2}, {"post_type": "post"})

    def ingest_batch(*views):
        records = (
            dict(zip(("page_id", "id", "count"), view, strict=True)) for view in views
        )
        file = source_dir / f"{next(file_counter)}.parquet"
        pq.write_table(to_arrow_table("statistics_pages", records), file)
        stream = read_stream(spark, str(source_dir), TABLE_SCHEMAS["statistics_pages"])
        gold_df = GoldAppend(spark, str(tmp_path / "job"), posts).catch_up(stream)
        return rows(gold_df.select("statistics_id", "post_id", "statistics_count"))

    return ingest_batch


@pytest.mark.parametrize("starts_empty", [False, True])
def test_edge_case_rows_are_handled_consistently_in_first_and_later_batches(
    append_to_gold, no_broadcast, starts_empty
):
    valid = [(-1, 1, 5), (0, 1, None), (63, 1, 1), (63, 1, 2)]
    invalid = [(None, 1, 1), (2, None, 1), (3, 2, 1), (4, 9, 1)]
    if starts_empty:
        assert append_to_gold() == []
    assert append_to_gold(*valid, *valid, *invalid) == valid
    assert append_to_gold(*valid, *invalid, (63, 1, 3), (7, 1, 1)) == [
        *valid,
        (7, 1, 1),
    ]
    assert append_to_gold(*valid, (7, 1, 1)) == [*valid, (7, 1, 1)]


def test_first_batch_is_cached_once_and_not_counted(spark, append_to_gold):
    df_class = type(spark.range(0))
    with (
        patch.object(
            df_class, "persist", autospec=True, side_effect=df_class.persist
        ) as persist_spy,
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
    ):
        assert append_to_gold((1, 1, 1)) == [(1, 1, 1)]
    assert (persist_spy.call_count, count_spy.call_count) == (1, 0)


def test_processed_ids_are_stored_from_cache_without_second_lookup(
    append_to_gold, monkeypatch
):
    store_batch, leaf_names = job.store_batch, set()

    def store_batch_spy(table, ids, batch_id):
        leaves = ids._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_names.update(
            leaves.apply(index).nodeName() for index in range(leaves.size())
        )
        store_batch(table, ids, batch_id)

    append_to_gold((1, 1, 1))
    monkeypatch.setattr(job, "store_batch", store_batch_spy)
    assert append_to_gold((1, 1, 1), (2, 1, 1)) == [(1, 1, 1), (2, 1, 1)]
    assert leaf_names == {"InMemoryRelation"}

"""Tests for vehicle and library export ingestion. All file contents are synthetic."""

from datetime import date, datetime

import pytest

from tarnflow.plans import library_exports
from tarnflow.plans.vehicles import VehicleStore
from tarnflow.queries import libraries, vehicles
from tarnflow.queries.inputs import tables
from tarnflow.session import create_local_dataframe
from tests.support import assert_matches_sql, failing, rows, write_tables


def test_vehicle_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    (responses,) = tables(spark, odd_dir, "vehicle_responses")
    store = VehicleStore(spark, str(tmp_path))
    for batch in (responses.where("response_id % 2 = 0"), responses, responses):
        store.ingest(batch)
    assert_matches_sql(store.records.read(), vehicles.API_RECORD_INGEST_SQL, odd_dir)
    assert_matches_sql(store.messages.read(), vehicles.SUCCESS_MESSAGES_SQL, odd_dir)
    assert_matches_sql(store.rejects.read(), vehicles.API_RECORD_REJECTS_SQL, odd_dir)


def test_failed_writes_emit_no_success_notice_and_are_redriven_once(
    spark, table, tmp_path
):
    payload = '{"statusCode": 200}'
    store = VehicleStore(spark, str(tmp_path))
    response = {"response_id": 1, "registration": "R", "payload": payload}
    with pytest.raises(Exception, match="made to fail"):
        store.ingest(table("vehicle_responses", response, {"response_id": 2}), failing)
    assert rows(store.notices()) == [
        (1, "write_failed", payload),
        (2, "rejected", None),
    ]
    assert store.records.read().isEmpty()
    assert [store.redrive().count() for _ in range(2)] == [1, 0]
    assert rows(store.notices().select("notice")) == [("added",), ("rejected",)]
    assert rows(store.records.read().select("response_id")) == [(1,)]


def test_monthly_plays_sum_increases_between_current_exports(spark, tmp_path):
    exports = [
        ("ann/iTunes-2025-01-31.txt", "A\t10\tx\t31/01/2025 23:59\nA\t5\ty\n\t1\tz"),
        ("ann/iTunes-2025-02-01.txt", "A\t999\tx"),
        ("ann/iTunes-2025-02-01.txt", "A\t50\tx\nA\t12\tx\nA\t3\ty\n\t2\tz\nA\tn/a\tx"),
        ("ann/iTunes-2025-04-01.txt", "B\t13\tx\nA\t3\ty\nA\t7\tnew"),
        ("ann/iTunes-2025-04-31.txt", "A\t500\tx"),
        ("iTunes-2025-01-01.txt", "A\t0\tx"),
        ("iTunes-2025-02-28.txt", "A\t1\tx"),
    ]
    contents, events = [], []
    for index, (key, lines) in enumerate(exports):
        content = f"Artist\tPlays\tLocation\tLast Played\n{lines}".encode()
        contents.append(
            {"content_id": index, "bucket": "b", "key": key, "content": content}
        )
        detail = {"bucket": {"name": "b"}, "object": {"key": key}}
        events.append(
            {"event_id": index, "detail_type": "Object Created", "detail": detail}
        )
    data_dir = write_tables(tmp_path, object_contents=contents, object_events=events)

    last_played = (
        libraries.library_export_ingest(spark, data_dir).select("last_played").dropna()
    )
    assert rows(last_played) == [(datetime(2025, 1, 31, 23, 59),)]
    assert rows(libraries.library_monthly_plays(spark, data_dir)) == [
        (date(2025, 2, 1), "A", 2 + 3 + 1, 3, 2),
        (date(2025, 2, 1), None, 1, 1, 1),
        (date(2025, 4, 1), "B", 1, 1, 1),
    ]
    assert libraries.library_monthly_plays(
        spark, write_tables(tmp_path / "empty")
    ).isEmpty()


def test_monthly_plays_deduplicate_daily_snapshots_and_skip_incomplete_rows(spark):
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    snapshots = [
        ("a", "é\U0001f3b5/z", 1, day1, "x", "by bucket", 0),
        ("b", "é\U0001f3b5/a", 1, day2, "x", "by bucket", 1),
        ("a", "é\U0001f3b5/z", 2, day2, "x", "by bucket", 90),
        (None, "é\U0001f3b5/z", 3, day2, "x", "by bucket", 91),
        ("a", "a", 1, day1, "x", "by key", 0),
        ("a", "a", 1, day2, "x", "by key", 2),
        ("a", "/z", 2, day2, "x", "by key", 92),
        ("a", None, 1, day1, "x", None, 0),
        ("a", None, 10, day2, "x", None, 3),
        ("a", None, 9, day2, "x", "outranked", 93),
        ("z", "z", 1, day2, "x", "no count", None),
        ("z", "z", 2, day2, None, "no location", 94),
        ("z", "z", 3, None, "x", "no day", 95),
    ]
    schema = (
        "bucket string, object_key string, position int, export_date date, location string, "
        "artist string, plays bigint"
    )
    assert rows(
        library_exports.compute_monthly_plays(
            create_local_dataframe(spark, snapshots * 2, schema)
        )
    ) == [
        (day1, "by bucket", 1, 1, 1),
        (day1, "by key", 2, 1, 1),
        (day1, None, 3, 1, 1),
    ]


def test_ingest_writes_one_file_per_small_month_partition(spark, lake, table):
    # Dates in month 13 are invalid, so they all go to the null month partition.
    days = [
        f"{year}-{month:02d}-01"
        for year in (2023, 2024, 2025)
        for month in range(1, 14)
    ]
    keys = [f"{library}/iTunes-{day}.txt" for library in "ab" for day in days]
    events = (
        {"event_id": event_id, "detail_type": "Object Created"}
        | {"detail": {"bucket": {"name": "b"}, "object": {"key": key}}}
        for event_id, key in enumerate(keys)
    )
    contents = [("b", key, b"Name\nOne\nTwo") for key in keys]
    files = create_local_dataframe(
        spark, contents, "bucket string, object_key string, content binary"
    )
    tracks = library_exports.ingest(lake, table("object_events", *events), files)
    assert tracks.count() == 2 * len(keys)
    assert len(tracks.inputFiles()) == 36 + 1


def test_valid_library_exports_are_loaded_across_encodings(
    spark, lake, table, tmp_path
):
    utf16_content = "\ufeffName\tPlays\tKind\r\nSong \U0001f3b5\t3\tAudio\r\n".encode(
        "utf-16-le"
    )
    contents = {
        "iTunes-2025-01-01.txt": utf16_content,
        "iTunes-2025-02-01.txt": "Plays\tName\tName\rmany\tÉté\tx\ty\r\r7".encode(
            "utf-8-sig"
        ),
        "iTunes-2025-02-02.txt": ("\ufeffName\n" + "long" * 50_000).encode("utf-16-be"),
        "iTunes-2025-03-01.txt": utf16_content[:-1],
        "iTunes-deleted-2025-04-01.txt": utf16_content,
        "iTunes-undated.txt": utf16_content,
        "_iTunes-2025-03-02.txt": b"",
        "iTunes-2025-03-03.txt": b"Name,Plays\nSong,3",
    }
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    for key, content in contents.items():
        (bucket / key).write_bytes(content)
    history = [
        (key, "Object Created") for key in [*contents, "iTunes-lost-2025-05-01.txt"]
    ]
    history.append(("iTunes-deleted-2025-04-01.txt", "Object Deleted"))
    events = (
        {
            "event_id": event_id,
            "event_time": datetime(2025, 6, 1),
            "detail_type": detail_type,
        }
        | {"detail": {"bucket": {"name": "b"}, "object": {"key": key}}}
        for event_id, (key, detail_type) in enumerate(history)
    )

    files = library_exports.read_buckets(spark, {"b": str(bucket)})
    tracks = library_exports.ingest(lake, table("object_events", *events), files)

    assert rows(
        tracks.select("export_date", "position", "name", "plays", "other_fields")
    ) == [
        (date(2025, 1, 1), 1, "Song \U0001f3b5", 3, {"Kind": "Audio"}),
        (date(2025, 2, 1), 1, "Été", None, {"Plays": "many", "#3": "x", "#4": "y"}),
        (date(2025, 2, 1), 3, None, 7, {}),
        (date(2025, 2, 2), 1, "long" * 50_000, None, {}),
    ]
    outcomes = spark.read.parquet(lake.report_path("library_outcomes"))
    assert rows(outcomes.where("NOT ok").select("object_key", "reason")) == [
        ("_iTunes-2025-03-02.txt", "empty"),
        ("iTunes-2025-03-01.txt", "unreadable"),
        ("iTunes-2025-03-03.txt", "no_header"),
        ("iTunes-lost-2025-05-01.txt", "missing"),
    ]

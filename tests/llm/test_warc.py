"""Round-trip tests for WARC archives and the capture index."""

import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnflow.llm import capture_index, warc, warc_format
from tarnflow.operators import joins
from tests.llm.support import make_dataframe
from tests.support import sorted_rows, rows

PAGES_SCHEMA = "page_id long, url string, html string, payload string"
NOON = datetime(2026, 1, 1, 12)
LARGE = "é" * 500
SMALL = "x" * 999
LONG_PATH = "https://long.test/" + "p" * 500
# Synthetic test data, including the text that mimics WARC headers and record terminators.
RECORDS = [
    (1, "https://a.test/1", LARGE),
    (1, "https://a.test/1", LARGE),
    (9, "http://www.A.test:80/1#top", LARGE),
    (5, "https://blog.a.test/", LARGE),
    (None, "https://aa.test/", LARGE),
    (2, None, SMALL),
    (3, "not a url", SMALL),
    (4, "https://b.test/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, LONG_PATH + "1", None),
    (7, LONG_PATH + "2", ""),
    (8, LONG_PATH + "3", "<p>long</p>" * 300_000),
    *((n, "https://hot.test/", f"page {n}") for n in range(100, 140)),
]


@pytest.fixture(scope="module")
def pages(spark):
    return make_dataframe(
        spark, [(*record, "clash") for record in RECORDS], PAGES_SCHEMA
    )


@pytest.fixture(scope="module")
def folder(pages, tmp_path_factory):
    """Write four-record archives and an index with two lines per block, three blocks per shard."""
    root = tmp_path_factory.mktemp("warc") / "with space"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warc, "ARCHIVE_RECORDS", 4)
        patch.setattr(joins, "fits_broadcast", lambda _: False)
        patch.setattr(capture_index, "BLOCKS_PER_SHARD", 3)
        captures = warc.write_archives(pages, f"{root}/archives", NOON)
        capture_index.build_index(captures, f"{root}/index", block_lines=2)
    return root


def test_index_lookup_and_full_scan_return_all_pages(spark, pages, folder):
    revisits = dict.fromkeys([1, 5], ("revisit", 9))
    expected = [
        (page_id, (html or "").encode(), *revisits.get(page_id, ("response", None)))
        for page_id, _, html in RECORDS
    ]
    lookup_df = warc.read_records(capture_index.find_urls(pages, f"{folder}/index"))
    for records_df in (lookup_df, warc.scan_archives(spark, f"{folder}/archives")):
        resolved_df = warc.resolve_revisits(records_df)
        result_df = resolved_df.select("page_id", "payload", "record_type", "refers_to")
        assert rows(result_df) == sorted_rows(expected)


def test_url_and_site_lookups_return_only_matching_captures(spark, folder):
    urls = make_dataframe(
        spark, zip(["a://a.test/1", LONG_PATH + "2", "z://z.zz", "!"]), "url string"
    )
    by_url = capture_index.find_urls(urls, f"{folder}/index")
    assert sorted(row.page_id for row in by_url.collect()) == [1, 1, 7, 9]
    hosts = make_dataframe(
        spark, zip(["A.test", "blog.a.test", "hot.test", None]), "host string"
    )
    by_site = capture_index.find_sites(hosts, f"{folder}/index")
    assert sorted(row.page_id for row in by_site.collect()) == [
        1,
        1,
        5,
        9,
        *range(100, 140),
    ]


def test_archives_and_index_are_plain_gzip_files(spark, folder):
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("archives/*")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(RECORDS)
    assert content.count(LARGE.encode()) == 2
    assert (
        content.count(b"\r\nWARC-Refers-To-Target-URI: http://www.A.test:80/1#top\r\n")
        == 3
    )
    shards = spark.read.parquet(f"{folder}/index/shards").orderBy("position").collect()
    blocks = [Path(shard.blocks.removeprefix("file:")).read_bytes() for shard in shards]
    lines = gzip.decompress(b"".join(blocks)).splitlines()
    assert len(shards) >= 9 and len(lines) == len(RECORDS) and lines == sorted(lines)


def test_url_keys_start_with_the_reversed_host(spark):
    expected = {
        "HTTPS://user@WWW.Blog.Example.com:443/A?b=1#c": "com,example,blog)/a?b=1",
        "http://example.com:8080?q": "com,example):8080?q",
        "http://example.com": "com,example)/",
        "two words": ")two%20words",
        None: ")/",
    }
    urls = make_dataframe(spark, zip(expected), "url string")
    assert (
        dict(urls.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected
    )


def test_empty_input_produces_empty_index(pages, tmp_path):
    captures = warc.write_archives(pages.limit(0), f"{tmp_path}/archives", NOON)
    capture_index.build_index(captures, f"{tmp_path}/index")
    records_df = warc.read_records(capture_index.find_urls(pages, f"{tmp_path}/index"))
    assert warc.resolve_revisits(records_df).collect() == []


def test_corrupt_archives_raise_errors():
    page = {"page_id": 1, "url": None, "payload": b"text", "original": None}
    record = warc_format.format_record(page, "2026-01-01T12:00:00Z")
    with pytest.raises(EOFError):
        list(
            warc_format.members(io.BytesIO((warc_format.compress(record, 1) * 2)[:-5]))
        )
    with pytest.raises(ValueError, match="exactly one"):
        warc_format.parse_record(record * 2)

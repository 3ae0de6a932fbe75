"""A two-level index from URLs to their captures in WARC archives.

Each capture is one line: its URL key, a space, and its location as JSON. Keys reverse the host
(``com,example,blog)/post``), so a site and its subdomains sort together. All lines are sorted and
stored in gzip blocks. A sparse directory stores only a prefix of each block's first line, so a
lookup binary-searches the directory, range-reads the block, and then binary-searches its lines.

Blocks and directory are split into bounded shards, so per-task memory does not grow with the index.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import Columns, map_batches, split_batches, sanitize_utf8
from tarnflow.llm.task_files import AtomicFileWriter, open_for_reading, range_reader
from tarnflow.llm.warc import CAPTURE_SCHEMA
from tarnflow.llm.warc_format import compress, decompress
from tarnflow.sources import filesystem

BLOCKS_PER_SHARD = 8192
# Caps the size of the broadcast shard list. This many full shards hold 500 billion captures.
MAX_SHARDS = 2**16

# Directory keys are first lines truncated to this length. Blocks that share a key are all searched.
_KEY_BYTES = 192
_SHARD_SCHEMA = "first binary, blocks string, directory string"
_ORIGIN = r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)\b)?"
_URL_PARTS = rf"\A(?:{_ORIGIN})?([^#]*)"
_SPACE_OR_CONTROL = r"[\x00-\x20\x7f]|%(?:[01]\p{XDigit}|7[Ff])"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for prefix scans.
_AFTER_ALL = b"\xff"


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ",")


def url_key(url: Column) -> Column:
    """Normalize a URL to a lowercase key without scheme, user, ``www.``, default port or fragment.

    The key starts with the reversed host, which is empty for nulls and URLs without a scheme.
    """
    normalized = F.lower(
        F.regexp_replace(F.ifnull(url, F.lit("")), _SPACE_OR_CONTROL, "%20")
    )
    host, path_and_query = (
        F.regexp_extract(normalized, _URL_PARTS, group) for group in (1, 2)
    )
    return F.concat(
        _reverse_host(host),
        F.lit(")"),
        F.regexp_replace(path_and_query, r"^(?=\?|\z)", "/"),
    )


def build_index(captures: DataFrame, folder: str, block_lines: int = 1000) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows to a folder that does not already contain one.

    Range partitioning on the full line handles skew: a host or URL with a third of all captures is
    spread over many shards. Duplicate captures are preserved, and empty input gives an empty index.
    """
    location = filesystem.qualify_path(captures.sparkSession, folder)
    capture_json = F.to_json(
        F.struct("file", "offset", "length", "page_id", "url", "record_type")
    )
    lines_df = captures.select(
        F.concat_ws(" ", url_key(F.col("url")), capture_json).alias("line")
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lines = (
            line.encode()
            for batch in split_batches(batches)
            for line in batch[0].to_pylist()
        )
        blocks = batched(lines, block_lines)
        for first_block in blocks:
            block_writer = AtomicFileWriter(f"{location}/blocks")
            directory_writer = AtomicFileWriter(f"{location}/directory")
            for block in chain([first_block], islice(blocks, BLOCKS_PER_SHARD - 1)):
                byte_range = block_writer.append(
                    compress(b"\n".join([*block, b""]), level=6)
                )
                directory_writer.append(
                    b"%d %d %b\n" % (*byte_range, block[0][:_KEY_BYTES])
                )
            yield [
                [first_block[0][:_KEY_BYTES]],
                [block_writer.finish(".gz")],
                [directory_writer.finish(".idx")],
            ]

    shards_df = map_batches(lines_df.orderBy("line"), write_shards, _SHARD_SCHEMA)
    manifest_df = shards_df.withColumn("position", F.monotonically_increasing_id())
    manifest_df.write.parquet(f"{folder}/shards")


def _find_prefix_range(start_keys: Sequence[bytes], prefix: bytes) -> slice:
    """Return the slice of sparse directory entries that may cover lines with this prefix."""
    key = prefix[:_KEY_BYTES]
    return slice(
        max(bisect_left(start_keys, key) - 1, 0),
        bisect_left(start_keys, key + _AFTER_ALL),
    )


def _read_directory(location: str) -> tuple[list[bytes], list[tuple[int, int]]]:
    with open_for_reading(location) as file:
        entries = [line.split(b" ", 2) for line in file.read().split(b"\n")[:-1]]
    return [key for *_, key in entries], [
        (int(offset), int(size)) for offset, size, _ in entries
    ]


def _find_blocks(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Return the candidate blocks for the prefixes, each with the prefixes to search it for."""
    spark = prefixes_df.sparkSession
    manifest_df = spark.read.schema(f"{_SHARD_SCHEMA}, position long").parquet(
        f"{folder}/shards"
    )
    sorted_shards = (
        manifest_df.orderBy("position").limit(MAX_SHARDS + 1).drop("position").toArrow()
    )
    if sorted_shards.num_rows > MAX_SHARDS:
        raise ValueError(
            f"The index has over {MAX_SHARDS} shards; build it in fewer partitions"
        )
    broadcast_shards = spark.sparkContext.broadcast(
        list(sorted_shards.to_pydict().values())
    )

    def search_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_keys, files, directories = broadcast_shards.value
        read_directory_cached = lru_cache(maxsize=4)(_read_directory)
        for batch in split_batches(batches):
            prefixes_by_block: dict[tuple, list[bytes]] = {}
            for prefix in map(str.encode, batch[0].to_pylist()):
                for shard in range(len(files))[_find_prefix_range(shard_keys, prefix)]:
                    block_keys, byte_ranges = read_directory_cached(directories[shard])
                    for byte_range in byte_ranges[
                        _find_prefix_range(block_keys, prefix)
                    ]:
                        prefixes_by_block.setdefault(
                            (files[shard], *byte_range), []
                        ).append(prefix)
            if prefixes_by_block:
                yield [
                    *zip(*prefixes_by_block, strict=True),
                    list(prefixes_by_block.values()),
                ]

    schema = "file string, offset long, length long, prefixes array<binary>"
    return map_batches(
        prefixes_df.distinct().orderBy("prefix"), search_directories, schema
    )


def _lookup(prefixes_df: DataFrame, folder: str) -> DataFrame:
    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        with range_reader() as read_range:
            for batch in split_batches(batches, 2**16):
                for *file_range, prefixes in zip(
                    *batch.to_pydict().values(), strict=True
                ):
                    lines, matches = (
                        decompress(read_range(*file_range)).split(b"\n")[:-1],
                        [],
                    )
                    for prefix in prefixes:
                        start = bisect_left(lines, prefix)
                        matches += lines[
                            start : bisect_left(lines, prefix + _AFTER_ALL, start)
                        ]
                    yield [matches]

    # Repartition the blocks to avoid skew, since one prefix may cover a large part of the index.
    blocks_df = _find_blocks(prefixes_df, folder).repartition(
        "file", "offset", F.col("prefixes")[0]
    )
    lines_df = map_batches(
        blocks_df.sortWithinPartitions("file", "offset"), search_blocks, "line string"
    )
    return lines_df.select(
        F.inline(F.array(F.from_json(F.split("line", " ", 2)[1], CAPTURE_SCHEMA)))
    )


def find_urls(urls: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """Return the captures whose :func:`url_key` matches any input URL, once per index entry."""
    exact_key = F.concat(url_key(sanitize_utf8(url)), F.lit(" "))
    return _lookup(urls.select(exact_key.alias("prefix")), folder)


def find_sites(hosts: DataFrame, folder: str, host: str = "host") -> DataFrame:
    """Return the distinct captures for the given hosts and their subdomains."""
    reversed_host = _reverse_host(
        F.regexp_replace(F.lower(sanitize_utf8(host)), r"^www\.", "")
    )
    prefixes = F.array(
        F.concat(reversed_host, F.lit(")")), F.concat(reversed_host, F.lit(","))
    )
    return _lookup(
        hosts.select(F.explode(prefixes).alias("prefix")).dropna(), folder
    ).distinct()

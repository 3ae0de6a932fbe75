"""Write web pages to WARC archives with payload deduplication, and read them back.

Tasks access the archives through Arrow filesystems, so the folder must be reachable from every
executor: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    split_batches,
    sanitize_utf8,
)
from tarnflow.llm.task_files import AtomicFileWriter, open_for_reading, range_reader
from tarnflow.llm.warc_format import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    compress,
    decompress,
    format_record,
    members,
    parse_record,
)
from tarnflow.operators.joins import join_skewed, bloom_filter_join
from tarnflow.sources import filesystem
from tarnflow.workspace import materialize, materialize_with_metrics

ARCHIVE_BYTES = 2**29
ARCHIVE_RECORDS = 100_000
READ_BYTES_PER_TASK = 2**25

_SPAN = ("file", "offset", "length")
_LOCATION = "file string, offset long, length long"
CAPTURE_SCHEMA = f"{_LOCATION}, page_id long, url string, record_type string"


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate page's ``page_id``, ``variant`` and highest-id ``original``."""
    large_pages = pages.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(
        large_pages.withColumn("digest", F.sha2("payload", 256)).drop("payload")
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    digest_groups = digests.groupBy("digest").agg(
        original, F.min("page_id").alias("lowest")
    )
    originals = materialize(
        digest_groups.where("lowest < original.page_id").drop("lowest")
    )
    duplicates = join_skewed(digests, originals, ["digest"]).where(
        "page_id < original.page_id"
    )
    return materialize(duplicates.select("page_id", "variant", "original").distinct())


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
) -> DataFrame:
    """Write a WARC record per row of ``page_id``, ``url`` and ``html``, and return the captures.

    The payload is the full HTML in UTF-8, with null treated as empty. Among duplicate payloads of
    at least ``min_revisit_bytes``, the highest id gets the response record and the rest get revisit
    records. A row with a null id is always a response, and duplicate rows each get a record.
    Whitespace and control characters in URLs are percent-encoded, and a missing URL is read back as
    null. Other columns are ignored, and empty input writes nothing. ``captured_at`` is treated as
    UTC.

    The result has ``CAPTURE_SCHEMA`` and is materialized, so later actions do not rewrite the
    archives. It is the authoritative manifest: a retried task may leave a complete but orphaned
    archive in ``folder``.
    """
    output_dir = filesystem.qualify_path(pages.sparkSession, folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        F.ifnull("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("variant", F.xxhash64("payload"))
    # Join payloads by page, never by digest, to avoid skew: a third of them may share one digest.
    revisits = _find_revisits(normalized_df, min_revisit_bytes)
    joined_df = bloom_filter_join(
        normalized_df, revisits, ["page_id", "variant"], "left"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (
            page for batch in split_batches(batches) for page in batch.to_pylist()
        )
        for first_page in page_iter:
            archive = AtomicFileWriter(output_dir)
            captures = []
            for page in chain([first_page], page_iter):
                span = archive.append(
                    compress(format_record(page, warc_date), compression_level)
                )
                record_type = REVISIT if page["original"] else RESPONSE
                captures.append((*span, page["page_id"], page["url"], record_type))
                if archive.size >= ARCHIVE_BYTES or len(captures) >= ARCHIVE_RECORDS:
                    break
            yield [
                [archive.finish(".warc.gz")] * len(captures),
                *zip(*captures, strict=True),
            ]

    return materialize(
        map_batches(joined_df.drop("variant"), write_partition, CAPTURE_SCHEMA)
    )


def _parse_record_batches(
    raw_records: Iterable[tuple[str, int, int, bytes]],
) -> Iterator[Columns]:
    """Parse records and yield them in batches of bounded size."""
    rows, buffered_bytes = [], 0
    for *location, record in raw_records:
        rows.append((*location, *parse_record(record)))
        buffered_bytes += len(record)
        if buffered_bytes >= SLICE_BYTES:
            yield list(zip(*rows, strict=True))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def read_records(captures: DataFrame) -> DataFrame:
    """Range-read the record at each ``file``, ``offset`` and ``length``, adding ``RECORD_SCHEMA``.

    Nearby records are read by the same task in offset order. A corrupt record raises an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        spans = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        with range_reader() as read_range:
            yield from _parse_record_batches(
                (*span, decompress(read_range(*span))) for span in spans
            )

    spans, metrics = materialize_with_metrics(
        captures.select(*_SPAN), size=F.sum("length")
    )
    # Size partitions by the bytes to be read; Spark would size them by these tiny index rows.
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (metrics["size"] or 0) // READ_BYTES_PER_TASK)
    partitioned_df = spans.repartition(
        num_partitions, "file", F.floor(F.col("offset") / SLICE_BYTES)
    )
    sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
    return map_batches(sorted_df, read_partition, f"{_LOCATION}, {RECORD_SCHEMA}")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all ``.warc.gz`` files in ``folder`` with the :func:`read_records` schema."""

    def iter_raw_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, int, bytes]]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_for_reading(path) as archive:
                yield from ((path, *member) for member in members(archive))

    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
    files = reader.load(folder, "binaryFile")
    schema = f"{_LOCATION}, {RECORD_SCHEMA}"
    return map_batches(
        files.select("path"),
        lambda batches: _parse_record_batches(iter_raw_records(batches)),
        schema,
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` from each revisit's response, and add its page id as ``refers_to``.

    These columns are null for revisits whose response is missing from ``records``.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.where(is_revisit).drop(*inherited_cols)
    non_revisits = records.where(~is_revisit)
    keys = F.col("record_id").alias("refers_to_record"), F.col("page_id").alias(
        "refers_to"
    )
    referenced_ids = revisits.select("refers_to_record").distinct()
    responses = non_revisits.select(*keys, *inherited_cols).join(
        referenced_ids, referenced_ids.columns, "left_semi"
    )
    originals = materialize(responses.dropDuplicates(referenced_ids.columns))
    resolved_df = join_skewed(revisits, originals, referenced_ids.columns, "left")
    return non_revisits.unionByName(resolved_df, allowMissingColumns=True)

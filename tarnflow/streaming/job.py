"""Shared components of streaming jobs: the file source, the job lifecycle and idempotent sinks.

Late data is never dropped, which rules out watermarks, and without them Spark's state store would
grow without bound. Jobs therefore keep their state in keyed tables, and each micro-batch looks up
and writes only the keys that it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnflow.operators.columns import union_all
from tarnflow.sources import filesystem
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.workspace import cached

FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder or a single file as a stream with an explicit schema.

    A backlog is processed in micro-batches of at most ``files_per_batch`` files.
    """
    if filesystem.is_file(spark, path):
        # The file source requires a folder or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(
        path, file_format, schema, maxFilesPerTrigger=files_per_batch
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    Restarting with the same folder resumes from the checkpoint without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if omitted, process available data and stop."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        """Return a job table where the row with the latest ``batch_id`` is current for each key."""
        path = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, path, f"{schema}, batch_id bigint", keys, ["batch_id"]
        )

    def _for_first_deliveries(
        self,
        stream: DataFrame,
        id_column: str,
        handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Build a sink that deduplicates on ``id_column`` across batches, then calls ``handler``.

        Seen IDs are tracked in bitmaps of 64 consecutive IDs per row. They are committed after
        ``handler`` has run, so a retried batch passes it the same rows again.
        """
        seen = self._table("seen_ids", "block bigint, bits bigint", ["block"])
        block = F.col("block")
        bitmask = F.expr(f"shiftleft(1L, int({id_column} & 63))")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if has_batch(seen, batch_id):
                return
            # The first batch has no IDs to look up, so further caching would only copy its rows.
            cache = nullcontext if batch_id == 0 else partial(cached, eager=False)
            distinct_df = batch.distinct().withColumn(
                "block", F.shiftright(id_column, 6)
            )
            with (
                cached(distinct_df, eager=False) as incoming,
                cache(
                    seen.lookup(incoming.select(block).distinct(), prune_by="block")
                ) as bitmaps,
            ):
                joined_df = incoming.join(bitmaps, "block", "left")
                is_new = F.zeroifnull("bits").bitwiseAND(bitmask) == 0
                with cache(joined_df.where(is_new).select(*batch.columns)) as new_df:
                    handler(new_df, batch_id)
                ids = union_all(
                    [bitmaps, incoming.select(block, bitmask.alias("bits"))]
                )
                store_batch(
                    seen,
                    ids.groupBy(block).agg(F.bit_or("bits").alias("bits")),
                    batch_id,
                )

        return stream.writeStream.foreachBatch(process_batch)


def has_batch(table: KeyedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed, as when Spark replays it after a restart."""
    return table.last_label() == str(batch_id)


def store_batch(
    table: KeyedTable, rows: DataFrame, batch_id: int, unique: bool = True
) -> None:
    """Upsert ``rows`` into a table that is versioned by ``batch_id``."""
    table.upsert(rows.withColumn("batch_id", F.lit(batch_id)), str(batch_id), unique)


def add_to_totals(table: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's ``deltas`` to the running totals for their keys, exactly once."""
    if has_batch(table, batch_id):
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in table.keys
    ]
    with cached(deltas.groupBy(*table.keys).agg(*sum_exprs)) as increments:
        previous_totals = table.lookup(increments.select(*table.keys))
        totals = (
            union_all([previous_totals, increments])
            .groupBy(*table.keys)
            .agg(*sum_exprs)
        )
        store_batch(table, totals, batch_id)

"""Streaming jobs that process object upload events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarnflow.functions.object_keys import KeyPolicy
from tarnflow.functions.times import HOUR, MINUTE, hour_start, time_bucket
from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import rows_with_skewed_keys
from tarnflow.operators.sessions import merge_sessions
from tarnflow.plans import uploads
from tarnflow.schemas import to_ddl
from tarnflow.session import create_local_dataframe
from tarnflow.sources import filesystem
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.streaming.job import StreamJob, add_to_totals, has_batch, store_batch
from tarnflow.workspace import cached

# A single upload's contribution to the aggregated metrics.
_METRIC_EXPRS = ("1L AS uploads", "zeroifnull(size_bytes) AS size_bytes")


class _UploadJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        policy: KeyPolicy = uploads.LIBRARY_EXPORT_POLICY,
    ):
        super().__init__(spark, folder)
        self.policy = policy

    def _judged(self, events: DataFrame) -> DataFrame:
        return uploads.with_validation_result(
            uploads.flatten_upload_events(events), self.policy
        )


class KeyValidation(_UploadJob):
    """Appends a validation result per delivered upload to ``verdicts``, partitioned by validity."""

    FIELDS = {
        "event_id": "bigint",
        "event_time": "timestamp_ntz",
        "object_key": "string",
        "valid": "boolean",
        "failed_check": "string",
    }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = self._judged(stream).select(*self.FIELDS).writeStream.format("parquet")
        return sink.partitionBy("valid").option("path", f"{self.folder}/verdicts")

    def result(self) -> DataFrame:
        path = f"{self.folder}/verdicts"
        schema = to_ddl(self.FIELDS)
        if not filesystem.exists(self.spark, path):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path).select(*self.FIELDS)


class HourlyValidation(_UploadJob):
    """Counts distinct uploads and their bytes per hour, bucket and validation result."""

    KEYS = ("hour_start", "bucket", "valid")
    SCHEMA = "hour_start timestamp_ntz, bucket string, valid boolean, uploads bigint, size_bytes bigint"

    @property
    def counts(self) -> KeyedTable:
        return self._table("counts", self.SCHEMA, self.KEYS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        validated = self._judged(stream).withColumn(
            "hour_start", hour_start(F.col("event_time"))
        )
        events = validated.select("event_id", *self.KEYS, "size_bytes")
        return self._for_first_deliveries(events, "event_id", self._add)

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")

    def _add(self, new_events: DataFrame, batch_id: int) -> None:
        deltas = new_events.selectExpr(*self.KEYS, *_METRIC_EXPRS)
        add_to_totals(self.counts, deltas, batch_id)


class UploadSessions(StreamJob):
    """Sessionizes each requester's distinct uploads, splitting on gaps longer than ``gap_seconds``.

    Each batch is merged with its requesters' stored sessions that are close in time. A late upload
    may extend a session backwards or merge two; superseded sessions are marked ``live = false``.
    """

    KEYS = ("requester", "session_start")
    SCHEMA = (
        "requester string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "uploads bigint, size_bytes bigint, end_period bigint, live boolean, batch_id bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        order = ("batch_id", "live")
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", self.SCHEMA, self.KEYS, order
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        events = (
            uploads.flatten_upload_events(stream)
            .dropna(subset=["requester"])
            .drop("bucket", "object_key")
        )
        return self._for_first_deliveries(events, "event_id", self._merge)

    def result(self) -> DataFrame:
        return self.sessions.read().where("live").drop("end_period", "live", "batch_id")

    def _merge(self, new_events: DataFrame, batch_id: int) -> None:
        spans = new_events.selectExpr(
            "requester",
            "event_time AS session_start",
            "event_time AS session_end",
            *_METRIC_EXPRS,
        )
        start = time_bucket(F.col("session_start"), self.gap_seconds)
        end = time_bucket(F.col("session_end"), self.gap_seconds)
        min_period, max_period = spans.agg(F.min(start), F.max(end)).first()
        if min_period is None or has_batch(self.sessions, batch_id):
            return
        in_merge_range = (F.col("end_period") >= min_period - 1) & (
            start <= max_period + 1
        )
        requesters = spans.select("requester").distinct()
        existing = self.sessions.lookup(requesters, within=in_merge_range).where("live")
        merged = merge_sessions(
            union_all([existing, spans]),
            ["requester"],
            self.gap_seconds,
            ["uploads", "size_bytes"],
        )
        # A merged session with an unchanged start takes precedence over its own tombstone.
        tombstones = existing.withColumn("live", F.lit(False))
        changes = union_all(
            [tombstones, merged.withColumns({"end_period": end, "live": F.lit(True)})]
        )
        store_batch(self.sessions, changes, batch_id, unique=False)


class UploadCorrections(_UploadJob):
    """Matches each invalid upload with the same requester's next valid upload within an hour.

    Uploads are stored by requester and hour. A new upload can only affect matches in its own hour
    and the previous one, so each batch recomputes only those hours. Invalid uploads with a null
    requester cannot be matched and are written directly to the result.
    """

    CELL = ("requester", "hour")

    @property
    def seen(self) -> KeyedTable:
        schema = (
            "requester string, hour bigint, event_id bigint, event_time timestamp_ntz"
        )
        return self._table(
            "uploads", f"{schema}, valid boolean", [*self.CELL, "event_id"]
        )

    @property
    def corrections(self) -> KeyedTable:
        schema = "event_id bigint, requester string, correction_id bigint, wait_seconds bigint"
        return self._table("corrections", schema, ["event_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        hour = time_bucket(F.col("event_time"), HOUR).alias("hour")
        events = self._judged(stream).select(
            "requester", hour, "event_id", "event_time", "valid"
        )
        return events.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self.corrections.read().drop("batch_id")

    def _match(self, batch: DataFrame, batch_id: int) -> None:
        hour = F.col("hour")
        with cached(batch) as incoming:
            with_requester = incoming.where("requester IS NOT NULL")
            anonymous = incoming.where("requester IS NULL AND NOT valid").select(
                "event_id"
            )
            store_batch(self.seen, with_requester, batch_id, unique=False)

            def build_hour_keys(*offsets: int) -> DataFrame:
                shifted_hour = F.explode(
                    F.array(*(hour + offset for offset in offsets))
                )
                return with_requester.select(
                    "requester", shifted_hour.alias("hour")
                ).distinct()

            with cached(
                self.seen.lookup(build_hour_keys(-1, 0, 1), prune_by="hour")
            ) as candidates:
                invalid = rows_with_skewed_keys(
                    candidates.where("NOT valid"), build_hour_keys(-1, 0)
                )
                matched = uploads.with_corrections(
                    invalid, candidates.where("valid"), HOUR
                )
                store_batch(
                    self.corrections,
                    union_all([matched, anonymous.distinct()]),
                    batch_id,
                )

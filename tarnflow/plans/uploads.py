"""Validation and reporting for files uploaded to the landing buckets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.object_keys import KeyPolicy, file_date
from tarnflow.functions.paths import basename, extension
from tarnflow.functions.times import HOUR, periods_between
from tarnflow.operators.sequences import asof_join

CREATED = "Object Created"
DELETED = "Object Deleted"

# Naming policy for music library exports, and the error reported when validation fails.
LIBRARY_EXPORT_POLICY = KeyPolicy(suffix="txt", token="iTunes")
VALIDATION_ERROR = "ValidationFailed"
VALIDATION_CAUSE = "File validation failed or returned error status"


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the nested details of object events into top-level columns."""
    return events.selectExpr(
        "event_id",
        "event_time",
        "detail_type",
        "detail.bucket.name AS bucket",
        "detail.object.key AS object_key",
        "detail.object.size AS size_bytes",
        "detail.requester AS requester",
    )


def flatten_upload_events(events: DataFrame) -> DataFrame:
    """Return flattened upload events, keeping duplicates. Supports batch and streaming input."""
    return flatten(events).where(F.col("detail_type") == CREATED).drop("detail_type")


def with_validation_result(
    uploads: DataFrame, policy: KeyPolicy = LIBRARY_EXPORT_POLICY
) -> DataFrame:
    """Add ``failed_check`` (the first check the object key fails) and a ``valid`` flag."""
    validated = uploads.withColumn(
        "failed_check", policy.failed_check(F.col("object_key"))
    )
    return validated.withColumn("valid", F.col("failed_check").isNull())


def validate_staged(
    events: DataFrame, policy: KeyPolicy = LIBRARY_EXPORT_POLICY
) -> DataFrame:
    """Check each distinct upload's suffix, token and date in order and report the first failure."""
    object_key = F.col("object_key")
    is_invalid = ~F.col("valid")
    uploads = flatten_upload_events(events).select("event_id", "object_key").distinct()
    return with_validation_result(uploads, policy).select(
        "event_id",
        "object_key",
        basename(object_key).alias("basename"),
        extension(object_key).alias("extension"),
        "valid",
        "failed_check",
        F.when(is_invalid, VALIDATION_ERROR).alias("error"),
        F.when(is_invalid, VALIDATION_CAUSE).alias("cause"),
    )


def validate_all(
    events: DataFrame, policy: KeyPolicy = LIBRARY_EXPORT_POLICY
) -> DataFrame:
    """Return the result of every check for each distinct upload, and whether all passed."""
    checks = {
        f"{name}_ok": passed
        for name, passed in policy.checks(F.col("object_key")).items()
    }
    results = (
        flatten_upload_events(events)
        .withColumns(checks)
        .select("event_id", *checks)
        .distinct()
    )
    return results.withColumn("valid", F.least(*checks))


def get_current_objects(
    events: DataFrame, policy: KeyPolicy = LIBRARY_EXPORT_POLICY
) -> DataFrame:
    """Return existing objects: those whose latest create or delete event is a create."""
    changes = (
        flatten(events)
        .where(F.col("detail_type").isin(CREATED, DELETED))
        .dropna(subset=["bucket", "object_key"])
        .withColumn("created", F.col("detail_type") == CREATED)
        .drop("detail_type", "requester")
        .distinct()
    )
    objects = changes.groupBy("bucket", "object_key").agg(
        F.max(F.struct("event_time", "event_id", "created", "size_bytes")).alias(
            "last"
        ),
        F.count_if("created").alias("uploads"),
    )
    return objects.where("last.created").select(
        "bucket",
        "object_key",
        "last.size_bytes",
        F.col("last.event_time").alias("modified_at"),
        "uploads",
        policy.is_valid(F.col("object_key")).alias("valid"),
    )


def find_delivery_gaps(
    events: DataFrame, policy: KeyPolicy = LIBRARY_EXPORT_POLICY
) -> DataFrame:
    """Find the missing date ranges between each uploader's valid files, based on file date."""
    object_key = F.col("object_key")
    file_dates = (
        flatten_upload_events(events)
        .where(policy.is_valid(object_key))
        .select("requester", file_date(object_key).alias("day"))
        .distinct()
        .dropna()
    )
    # Each uploader now has at most one row per calendar day, however many files they sent.
    previous_date = F.lag("day").over(Window.partitionBy("requester").orderBy("day"))
    return file_dates.select(
        "requester",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_date) - 1).cast("bigint").alias("missing_days"),
    ).where("missing_days > 0")


def with_corrections(
    rejected: DataFrame, accepted: DataFrame, within_seconds: int = HOUR
) -> DataFrame:
    """Match each rejected upload to the same uploader's next accepted upload.

    Adds ``correction_id`` and ``wait_seconds``, both null if no match arrives in ``within_seconds``.
    """
    candidates = accepted.select("requester", "event_time", "event_id")
    matched = asof_join(
        rejected,
        candidates,
        ["requester"],
        "event_time",
        forward=True,
        allow_equal=False,
    )
    rejected_at = F.col("event_time")
    corrected_at = F.col("match.event_time")
    within_tolerance = corrected_at - rejected_at <= F.make_dt_interval(
        secs=F.lit(within_seconds)
    )
    return matched.select(
        *rejected.columns,
        F.when(within_tolerance, F.col("match.event_id")).alias("correction_id"),
        F.when(within_tolerance, periods_between(rejected_at, corrected_at)).alias(
            "wait_seconds"
        ),
    )

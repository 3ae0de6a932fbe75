"""Queries on object events from the landing buckets."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import uploads
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import table


def _select_sql(columns: str) -> str:
    return f"WITH {sql.UPLOADS} SELECT {columns} FROM uploads"


def validate_keys_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each object key's suffix, token and date, stopping at its first failed check."""
    return uploads.validate_staged(table(spark, data_dir, "object_events"))


VALIDATE_KEYS_STAGED_SQL = _select_sql("""
    event_id, object_key, basename, extension, valid, failed_check,
    if(valid, NULL, 'ValidationFailed') AS error,
    if(valid, NULL, 'File validation failed or returned error status') AS cause
""")


def validate_keys_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall validation status and per-check results for each upload."""
    return uploads.validate_all(table(spark, data_dir, "object_events"))


VALIDATE_KEYS_ALL_SQL = _select_sql("event_id, suffix_ok, token_ok, date_ok, valid")


def key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each uploaded file's key into basename and extension."""
    validated_df = validate_keys_fail_fast(spark, data_dir)
    return validated_df.select("event_id", "object_key", "basename", "extension")


KEY_PARTS_SQL = _select_sql("event_id, object_key, basename, extension")


def key_suffix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file has the required extension."""
    return validate_keys_all(spark, data_dir).select("event_id", "suffix_ok")


KEY_SUFFIX_CHECK_SQL = _select_sql("event_id, suffix_ok")


def key_token_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file's name contains the required token."""
    return validate_keys_all(spark, data_dir).select("event_id", "token_ok")


KEY_TOKEN_CHECK_SQL = _select_sql("event_id, token_ok")


def key_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file's name contains a date-like pattern."""
    return validate_keys_all(spark, data_dir).select("event_id", "date_ok")


KEY_DATE_CHECK_SQL = _select_sql("event_id, date_ok")


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the current bucket inventory from create and delete events."""
    return uploads.get_current_objects(table(spark, data_dir, "object_events"))


BUCKET_INVENTORY_SQL = f"""
WITH {sql.UPLOADS}
SELECT bucket, object_key, size_bytes, event_time AS modified_at,
       count(*) FILTER (detail_type = 'Object Created') OVER per_object AS uploads, valid
FROM (SELECT DISTINCT * FROM checked_events)
WHERE detail_type IN ('Object Created', 'Object Deleted')
      AND bucket IS NOT NULL AND object_key IS NOT NULL
WINDOW per_object AS (PARTITION BY bucket, object_key)
QUALIFY row_number() OVER (per_object ORDER BY event_time DESC, event_id DESC) = 1
        AND detail_type = 'Object Created'
"""


def upload_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the file dates of each requester's valid uploads."""
    return uploads.find_delivery_gaps(table(spark, data_dir, "object_events"))


_FILE_DATE_SQL = sql.parse_strict_timestamp(
    r"regexp_extract(basename, '\d{4}-\d\d-\d\d')", ".*"
)

UPLOAD_GAPS_SQL = f"""
WITH {sql.UPLOADS},
days AS (
    SELECT DISTINCT requester, ({_FILE_DATE_SQL})::DATE AS day
    FROM uploads WHERE valid AND requester IS NOT NULL AND day IS NOT NULL)
SELECT requester, lag(day) OVER (PARTITION BY requester ORDER BY day) + 1 AS gap_start,
       day - 1 AS gap_end, day - gap_start AS missing_days
FROM days QUALIFY missing_days > 0
"""

"""Streaming queries that process all available input and return the job's persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import stream, table
from tarnflow.streaming import statistics, uploads, vehicles
from tarnflow.workspace import new_workspace_path


def stream_validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of upload events, writing valid and invalid events separately."""
    job = uploads.KeyValidation(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "object_events"))


STREAM_VALIDATE_KEYS_SQL = f"""
WITH {sql.UPLOADS}
SELECT event_id, event_time, object_key, valid, failed_check
FROM checked_events WHERE detail_type = 'Object Created'
"""


def stream_validation_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid uploads per hour and bucket, deduplicating redelivered events."""
    job = uploads.HourlyValidation(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "object_events"))


STREAM_VALIDATION_HOURLY_SQL = f"""
WITH {sql.UPLOADS}
SELECT date_trunc('hour', event_time) AS hour_start, bucket, valid, count(*) AS uploads,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM uploads GROUP BY ALL
"""


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize uploads by requester, allowing inactivity gaps of up to 30 minutes."""
    job = uploads.UploadSessions(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "object_events"))


STREAM_UPLOAD_SESSIONS_SQL = f"""
WITH {sql.UPLOADS},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY requester ORDER BY event_time)
                  > INTERVAL 30 MINUTES AS pause
    FROM uploads WHERE requester IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY requester ORDER BY event_time) AS session
    FROM paused)
SELECT requester, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS uploads, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM numbered GROUP BY requester, session
"""


def stream_upload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rejected upload to the requester's next valid upload within an hour."""
    job = uploads.UploadCorrections(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "object_events"))


STREAM_UPLOAD_CORRECTIONS_SQL = f"""
WITH {sql.UPLOADS}
SELECT r.event_id, r.requester, c.event_id AS correction_id,
       (epoch_us(c.event_time) - epoch_us(r.event_time)) // 1000000 AS wait_seconds
FROM uploads r LEFT JOIN uploads c
     ON c.valid AND c.requester = r.requester AND c.event_time > r.event_time
        AND c.event_time <= r.event_time + INTERVAL 1 HOUR
WHERE NOT r.valid
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY c.event_time, c.event_id) = 1
"""


def stream_api_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of lookup responses into the vehicle table."""
    job = vehicles.VehicleIngestion(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "vehicle_responses"))


STREAM_API_RECORD_INGEST_SQL = f"WITH {sql.VEHICLES} SELECT * FROM vehicles"


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream page statistics extracts into bronze, overwriting each site's previous snapshot."""
    job = statistics.BronzeStatistics(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "api_fetches"))


STREAM_RAW_TO_BRONZE_SQL = f"""
WITH {sql.SNAPSHOTS},
latest AS (
    SELECT * FROM snapshots WHERE dataset = 'statistics_pages'
    QUALIFY turn = max(turn) OVER (PARTITION BY site))
SELECT site, position, fetch_id, {sql.extract_statistics_fields("record")}
FROM (SELECT site, fetch_id, unnest(records) AS record,
             generate_subscripts(records, 1)::INT AS position
      FROM latest)
"""


def stream_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new page statistics to gold with exactly-once semantics."""
    job = statistics.GoldAppend(
        spark, new_workspace_path(spark, "stream"), table(spark, data_dir, "posts")
    )
    return job.catch_up(stream(spark, data_dir, "statistics_pages"))


STREAM_GOLD_APPEND_SQL = f"SELECT DISTINCT * FROM ({sql.gold_rows()})"


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily view totals from a stream of updates that correct earlier values."""
    job = statistics.DailyTotals(spark, new_workspace_path(spark, "stream"))
    return job.catch_up(stream(spark, data_dir, "statistics_updates"))


STREAM_DAILY_TOTALS_SQL = f"""
WITH {sql.LATEST_UPDATES}
SELECT date::DATE AS day, count(*) AS pages, coalesce(sum(count), 0)::BIGINT AS views
FROM winning_updates GROUP BY 1
"""


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for incoming statistics updates."""
    posts = table(spark, data_dir, "posts")
    job = statistics.QualityMonitor(spark, new_workspace_path(spark, "stream"), posts)
    return job.catch_up(stream(spark, data_dir, "statistics_updates"))


STREAM_DQ_MONITOR_SQL = """
WITH hours AS (
    SELECT date_trunc('hour', extracted_at) AS hour_start, count(*) AS row_count,
           count(*) FILTER (uri IS NULL OR type IS NULL OR date IS NULL OR count IS NULL
                            OR id IS NULL) AS incomplete_rows,
           count(*) FILTER (count IS NULL OR count NOT BETWEEN 1 AND 999) AS bad_count_rows,
           count(*) FILTER (date > extracted_at) AS future_rows,
           count(*) FILTER (id IS NULL OR id NOT IN (SELECT id FROM posts)) AS orphan_rows
    FROM statistics_updates GROUP BY 1)
SELECT *, incomplete_rows + bad_count_rows + future_rows = 0 AND 10 * orphan_rows <= row_count
              AS passed
FROM hours
"""

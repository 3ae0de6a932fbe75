"""Queries on extraction runs and their API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import paths
from tarnflow.operators.columns import union_all
from tarnflow.plans import bronze, monitoring, outcomes, raw, snapshots
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import AS_OF_TIME, create_lake, table, tables
from tarnflow.sources.writers import store


def expand_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's endpoint list into one row per entry."""
    entries = raw.expand_endpoints(table(spark, data_dir, "extract_runs"))
    return entries.select("run_id", "position", "url", "dataset")


EXPAND_ENDPOINTS_SQL = (
    f"WITH {sql.ENTRIES} SELECT run_id, position, url, dataset FROM entries"
)


def dataset_name_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dataset name from each request URL."""
    dataset = paths.dataset_name_from_url(F.col("url")).alias("dataset")
    return table(spark, data_dir, "api_fetches").select("fetch_id", "url", dataset)


DATASET_NAME_FROM_URL_SQL = f"""
SELECT fetch_id, url, {sql.extract_dataset_from_url("url")} AS dataset FROM api_fetches
"""


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each API response can be ingested, with the rejection reason if not."""
    classified_df = raw.classify_fetches(table(spark, data_dir, "api_fetches"))
    with_dataset_df = classified_df.withColumn(
        "dataset", paths.dataset_name_from_url(F.col("url"))
    )
    reason = F.when(raw.has_dataset_name(F.col("dataset")), F.col("problem")).otherwise(
        "no_name"
    )
    return outcomes.with_outcome(with_dataset_df, reason).select(
        "fetch_id", "dataset", "ok", "reason"
    )


CLASSIFY_PAYLOADS_SQL = f"""
WITH {sql.CLASSIFIED_FETCHES}
SELECT fetch_id, dataset, reason IS NULL AS ok, reason
FROM (SELECT *, if(regexp_full_match(dataset, '[[:space:]]*'), 'no_name', problem) AS reason
      FROM judged_fetches)
"""


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run's endpoints into the raw layer and report the outcome per entry."""
    outcomes_df = raw.ingest(
        create_lake(spark), *tables(spark, data_dir, "extract_runs", "api_fetches")
    )
    return outcomes_df.select(
        "run_id", "position", "url", "dataset", "ok", "reason", "landed"
    )


RAW_INGEST_SQL = f"""
WITH {sql.RAW_OUTCOMES} SELECT run_id, position, url, dataset, ok, reason, landed FROM raw_outcomes
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed items for each run and for the bronze conversion."""
    runs, fetches, objects = tables(
        spark, data_dir, "extract_runs", "api_fetches", "raw_objects"
    )
    counts = {
        "raw": raw.count_outcomes_by_run(
            runs, raw.compute_entry_outcomes(runs, fetches)
        ),
        "bronze": outcomes.count_outcomes(
            bronze.validate_documents(bronze.list_documents(objects))
        ),
    }
    summary_df = union_all(
        df.withColumn("stage", F.lit(stage)) for stage, df in counts.items()
    )
    return summary_df.select("stage", "run_id", "total", "succeeded", "failed")


RUN_SUMMARY_SQL = f"""
WITH {sql.RAW_OUTCOMES}, {sql.RAW_DOCUMENTS}
SELECT 'raw' AS stage, run_id, count(ok) AS total, count(ok) - count(reason) AS succeeded,
       count(reason) AS failed
FROM extract_runs LEFT JOIN raw_outcomes USING (run_id) GROUP BY run_id
UNION ALL
SELECT 'bronze', NULL, count(*), count(*) - count(reason), count(reason) FROM raw_documents
"""


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert for each run with failures or no endpoints."""
    runs, fetches = tables(spark, data_dir, "extract_runs", "api_fetches")
    counts = raw.count_outcomes_by_run(runs, raw.compute_entry_outcomes(runs, fetches))
    alerts = outcomes.build_alerts(counts, "raw", outcomes.NO_ENDPOINTS_MESSAGE)
    return alerts.select("run_id", "site", "subject", "message")


FAILURE_ALERTS_SQL = f"""
WITH {sql.RAW_OUTCOMES}
SELECT run_id, site, 'data_blog_api_raw: Failed' AS subject,
       'data_blog_api_raw: No API endpoints returned.' AS message
FROM extract_runs ANTI JOIN entries USING (run_id)
UNION ALL
SELECT run_id, site, 'data_blog_api_raw: Ran With Failures',
       'data_blog_api_raw ran with ' || count(*) || ' errors.  Please check logs.'
FROM raw_outcomes WHERE NOT ok GROUP BY run_id, site
"""


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data freshness and failed fetches since the last success, per site and dataset."""
    return monitoring.dataset_freshness(
        table(spark, data_dir, "api_fetches"), AS_OF_TIME
    )


DATASET_FRESHNESS_SQL = f"""
WITH {sql.CLASSIFIED_FETCHES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site, dataset ORDER BY fetched_at, fetch_id) AS turn
    FROM judged_fetches)
SELECT site, dataset, max(fetched_at) AS last_attempt_at,
       max(fetched_at) FILTER (problem IS NULL) AS last_good_at,
       count(*) - coalesce(max(turn) FILTER (problem IS NULL), 0) AS failures_since,
       floor((epoch_us(TIMESTAMP '{AS_OF_TIME}') - epoch_us(last_good_at)) / 3.6e9)::BIGINT
           AS age_hours
FROM numbered GROUP BY site, dataset
"""


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's daily errors, latency and volume."""
    return monitoring.endpoint_health(table(spark, data_dir, "api_fetches"))


ENDPOINT_HEALTH_SQL = f"""
SELECT {sql.extract_dataset_from_url("url")} AS dataset, fetched_at::DATE AS day, count(*) AS calls,
       count(*) - count(status) AS timeouts, count(*) FILTER (status <> 200) AS http_errors,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(*) + 1) // 2] AS median_ms,
       list(elapsed_ms ORDER BY elapsed_ms)[(count(*) * 95 + 99) // 100] AS p95_ms,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM api_fetches GROUP BY 1, 2
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields added or removed between consecutive snapshots of a dataset."""
    return snapshots.schema_drift(table(spark, data_dir, "api_fetches"))


SCHEMA_DRIFT_SQL = f"""
WITH {sql.SNAPSHOTS},
shapes AS (
    SELECT *, flatten(list_transform(records, lambda r: json_keys(r))) AS fields FROM snapshots)
SELECT n.fetch_id, field, n.site, n.dataset, o.fetch_id AS previous_fetch_id,
       if(list_contains(n.fields, field), 'added', 'removed') AS change
FROM shapes n JOIN shapes o ON n.site = o.site AND n.dataset = o.dataset AND n.turn = o.turn + 1,
     unnest(list_distinct(n.fields || o.fields)) AS names(field)
WHERE list_contains(n.fields, field) <> list_contains(o.fields, field)
"""

_SNAPSHOT_POST_ID = sql.extract_json_integer("record", "ID", r"\d+")

_SNAPSHOT_POSTS = f"""{sql.SNAPSHOTS},
turns AS (SELECT * FROM snapshots WHERE dataset = 'posts'),
snapshot_posts AS (
    SELECT site, turn, record, {_SNAPSHOT_POST_ID} AS post_id
    FROM (SELECT site, turn, unnest(records) AS record, generate_subscripts(records, 1) AS position
          FROM turns)
    WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, turn, post_id ORDER BY position DESC) = 1)"""


def posts_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each site's consecutive snapshots to find added, removed and changed posts."""
    return snapshots.diff_post_snapshots(table(spark, data_dir, "api_fetches"))


POSTS_SNAPSHOT_DIFF_SQL = f"""
WITH {_SNAPSHOT_POSTS},
compared AS (
    SELECT site, turn, post_id, o.record AS older, n.record AS newer,
           list_sort(list_filter(
               list_distinct(json_keys(older) || json_keys(newer)),
               lambda f: f <> 'ID' AND (older ->> f) IS DISTINCT FROM (newer ->> f))) AS changed
    FROM snapshot_posts n
    FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM snapshot_posts) o
         USING (site, turn, post_id))
SELECT fetch_id, post_id, site,
       CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       if(change = 'changed', changed, []) AS changed_fields
FROM compared JOIN turns USING (site, turn)
WHERE turn > 1 AND (older IS NULL OR newer IS NULL OR len(changed) > 0)
"""


def posts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each post's title and status."""
    history = snapshots.build_post_history(table(spark, data_dir, "api_fetches"))
    return store(history, create_lake(spark).path("gold", "posts_history"))


POSTS_HISTORY_SQL = f"""
WITH {_SNAPSHOT_POSTS},
states AS (
    SELECT site, post_id, turn, record ->> 'post_title' AS post_title,
           record ->> 'post_status' AS post_status,
           turn - row_number() OVER (
               PARTITION BY site, post_id, post_title, post_status ORDER BY turn) AS stretch
    FROM snapshot_posts),
versions AS (
    SELECT site, post_id, post_title, post_status, min(turn) AS opened, max(turn) + 1 AS closed
    FROM states GROUP BY site, post_id, post_title, post_status, stretch)
SELECT v.site, post_id,
       row_number() OVER (PARTITION BY v.site, post_id ORDER BY opened)::INT AS version,
       post_title, post_status, a.fetched_at AS valid_from, b.fetched_at AS valid_to
FROM versions v JOIN turns a ON a.site = v.site AND a.turn = opened
LEFT JOIN turns b ON b.site = v.site AND b.turn = closed
"""

"""Fault injection queries that fail a real write to verify recovery on the configured storage."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.times import time_literal
from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import join_skewed
from tarnflow.plans import bronze, gold, vehicles, workflow
from tarnflow.plans.lake import Lake
from tarnflow.quality.rulesets import SILVER_RULESETS
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import (
    AS_OF_TIME,
    BLOG_TABLES,
    TRAFFIC_TABLES,
    create_lake,
    table,
    load_tables_by_name,
)
from tarnflow.queries.vehicles import SUCCESS_MESSAGES_SQL
from tarnflow.session import create_local_dataframe, run_concurrently
from tarnflow.sources.publish import is_published
from tarnflow.sources.readers import read_parquet
from tarnflow.sources.writers import WRITE_ERRORS
from tarnflow.workspace import materialize

# The first load covers data before this cutoff. Failures are injected into the second load.
SECOND_LOAD_START = datetime(2025, 12, 1)
EXPECTED_DATASETS = (*BLOG_TABLES, "comments")

_INJECTED_FAILURE_MESSAGE = "A recovery drill stopped this write"

# Row counts keyed by the set of input files.
_RowCountCache = dict[frozenset[str], int]


def _inject_failure_when(condition: Column, rows: DataFrame) -> DataFrame:
    """Return ``rows`` with an assertion that fails the job on a row matching ``condition``."""
    return rows.where(F.assert_true(~condition, _INJECTED_FAILURE_MESSAGE).isNull())


def _inject_failure_in_last_task(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with an extra partition that makes the job's last task fail."""
    failing_df = _inject_failure_when(
        F.col("id") == 0, rows.sparkSession.range(0, 1, 1, 1)
    )
    return union_all([rows, failing_df.drop("id")])


def _count_visible_rows(
    spark: SparkSession, counted: _RowCountCache, *paths: str
) -> int:
    """Count the rows currently visible to readers, caching by file set in ``counted``.

    Every write generates new file names, so modified tables miss the cache and are recounted.
    """
    published_dfs = [
        read_parquet(spark, path).select()
        for path in paths
        if is_published(spark, path)
    ]
    if not published_dfs:
        return 0
    combined_df = union_all(published_dfs)
    files = frozenset(combined_df.inputFiles())
    if files not in counted:
        counted[files] = combined_df.count()
    return counted[files]


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a run during the gold write, resume it, and report visible row counts per attempt."""
    lake = create_lake(spark)
    bronze.load_tables(lake, load_tables_by_name(spark, data_dir, *TRAFFIC_TABLES))
    stages = workflow.build_stages_after_bronze(lake, AS_OF_TIME)
    failing_stages = {
        **stages,
        "gold": partial(stages["gold"], before_write=_inject_failure_in_last_task),
    }
    run_attempt = partial(_run_workflow_attempt, lake, counted={})
    report_rows = [*run_attempt(1, failing_stages), *run_attempt(2, stages)]
    schema = "attempt int, stage string, status string, visible_rows bigint"
    return create_local_dataframe(spark, report_rows, schema)


MEDALLION_RESTART_SQL = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM posts) + (SELECT count(*) FROM statistics_pages) AS silver,
           (SELECT count(*) FROM ({sql.gold_rows()})) AS gold)
SELECT unnest([1, 1, 1, 2, 2, 2]) AS attempt,
       unnest(['silver', 'quality', 'gold', 'silver', 'quality', 'gold']) AS stage,
       unnest(['done', 'done', 'failed', 'skipped', 'skipped', 'done']) AS status,
       unnest([silver, 47, 0, silver, 47, gold]) AS visible_rows
FROM sizes
"""


def _run_workflow_attempt(
    lake: Lake, number: int, stages: workflow.Stages, counted: _RowCountCache
) -> list[tuple]:
    try:
        statuses = workflow.run_stages(lake, stages)
    except workflow.StageFailed as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error.__cause__):
            raise
        statuses = error.statuses
    output_paths = {
        "silver": [lake.path("silver", name) for name in TRAFFIC_TABLES],
        "quality": [lake.report_path(f"quality/{name}") for name in SILVER_RULESETS],
        "gold": [lake.path("gold", gold.GOLD_TABLE)],
    }
    count_jobs = [
        partial(_count_visible_rows, lake.spark, counted, *output_paths[stage])
        for stage in statuses
    ]
    row_counts = run_concurrently(lake.spark, count_jobs)
    return [
        (number, *entry, count)
        for entry, count in zip(statuses.items(), row_counts, strict=True)
    ]


def bronze_failure_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw objects twice, failing the second posts write, and report per dataset."""
    documents_df = bronze.list_documents(table(spark, data_dir, "raw_objects"))
    first_load_df = documents_df.where(
        F.col("modified_at") < time_literal(SECOND_LOAD_START)
    )
    fail_posts_write = partial(
        _inject_failure_when, F.expr("dataset = 'posts' AND index + 1 <=> row_count")
    )
    first_run_lake = create_lake(spark)
    second_run_lake = replace(first_run_lake, run="second")
    first_report_df = _build_dataset_report(
        first_run_lake,
        bronze.refresh(first_run_lake, first_load_df, expected=EXPECTED_DATASETS),
    )
    outcomes_df = bronze.refresh(
        second_run_lake, documents_df, None, EXPECTED_DATASETS, fail_posts_write
    )
    reports = enumerate(
        [first_report_df, _build_dataset_report(second_run_lake, outcomes_df)], start=1
    )
    return union_all(
        df.select(F.lit(attempt).alias("attempt"), "*") for attempt, df in reports
    )


BRONZE_FAILURE_ROUTES_SQL = f"""
WITH {sql.RAW_DOCUMENTS},
attempts(attempt) AS (VALUES (1), (2)),
tallies AS (
    SELECT attempt, dataset, count(path) AS objects, count(path) FILTER (reason IS NULL) AS good,
           sum(len(records)) FILTER (reason IS NULL) AS records
    FROM attempts,
         (FROM raw_documents UNION ALL BY NAME SELECT unnest({list(EXPECTED_DATASETS)}) AS dataset)
    WHERE attempt = 2 OR path IS NULL OR modified_at < '{SECOND_LOAD_START}' GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN objects = 0 THEN 'missing' WHEN good = 0 THEN 'no_data'
                   WHEN attempt = 2 AND dataset = 'posts' THEN 'write_failed'
                   ELSE 'replaced' END AS status,
           if(status = 'replaced', good, 0) AS succeeded, greatest(objects, 1) - succeeded AS failed
    FROM tallies)
SELECT attempt, dataset, status, succeeded, failed,
       coalesce(last_value(if(status = 'replaced', records, NULL) IGNORE NULLS)
           OVER (PARTITION BY dataset ORDER BY attempt), 0)::BIGINT AS visible_rows,
       CASE WHEN failed > 0 THEN 'data_blog_api_bronze ran with '
           || sum(failed) OVER (PARTITION BY attempt) || ' errors.  Please check logs.' END AS alert
FROM judged
"""


def _build_dataset_report(lake: Lake, outcomes_df: DataFrame) -> DataFrame:
    """Report each dataset's status, visible row count and alert message after a bronze run."""
    reason = F.col("reason")
    status = (
        F.when(F.bool_or("ok"), "replaced")
        .when(F.bool_or(reason == bronze.WRITE_FAILED), bronze.WRITE_FAILED)
        .when(F.bool_or(reason == bronze.MISSING), bronze.MISSING)
        .otherwise("no_data")
    )
    count_exprs = F.count_if("ok").alias("succeeded"), F.count("reason").alias("failed")
    status_df = outcomes_df.groupBy("dataset").agg(status.alias("status"), *count_exprs)
    datasets = lake.datasets("bronze")
    count_jobs = [
        partial(_count_visible_rows, lake.spark, {}, lake.path("bronze", name))
        for name in datasets
    ]
    row_counts = zip(datasets, run_concurrently(lake.spark, count_jobs), strict=True)
    row_counts_df = create_local_dataframe(
        lake.spark, row_counts, "dataset string, visible_rows bigint"
    )
    alert = read_parquet(lake.spark, lake.report_path("bronze_alerts")).first()
    message = F.when(F.col("failed") > 0, alert and alert.message).cast("string")
    return (
        status_df.join(row_counts_df, "dataset", "left")
        .fillna(0)
        .withColumn("alert", message)
    )


def api_record_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the second vehicle load, redrive it from its notifications, and report all attempts."""
    responses_df = materialize(table(spark, data_dir, "vehicle_responses").distinct())
    is_first_load = F.col("received_at") < time_literal(SECOND_LOAD_START)
    store = vehicles.VehicleStore(spark, create_lake(spark).path("current", "vehicles"))

    def build_report(attempt: int, batch_df: DataFrame) -> DataFrame:
        attempted_df = batch_df.select(
            F.lit(attempt).alias("attempt"), "response_id", "registration"
        )
        notifications_df = attempted_df.join(store.notices(), "response_id")
        notifications_df = notifications_df.select(
            *attempted_df.columns, "notice", "message"
        )
        stored_df = store.records.read().selectExpr(
            "registration", "response_id stored_response_id"
        )
        joined_df = join_skewed(
            materialize(notifications_df),
            materialize(stored_df),
            ["registration"],
            "left",
        )
        return joined_df.select(*notifications_df.columns, "stored_response_id")

    store.ingest(responses_df.where(is_first_load))
    first_report_df = build_report(1, responses_df.where(is_first_load))
    try:
        store.ingest(
            responses_df.where(~is_first_load),
            before_write=_inject_failure_in_last_task,
        )
    except WRITE_ERRORS as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    second_report_df = build_report(2, responses_df.where(~is_first_load))
    return union_all(
        [first_report_df, second_report_df, build_report(3, store.redrive())]
    )


API_RECORD_REDRIVE_SQL = f"""
WITH {sql.VEHICLES},
taken AS (
    SELECT if(received_at < '{SECOND_LOAD_START}', 1, 2) AS attempt, * FROM responses
    UNION ALL
    SELECT 3, * FROM responses WHERE received_at >= '{SECOND_LOAD_START}' AND reason IS NULL),
stored AS (
    SELECT registration, last(response_id ORDER BY received_at, response_id) AS at_last,
           last(response_id ORDER BY received_at, response_id)
               FILTER (received_at < '{SECOND_LOAD_START}') AS at_first
    FROM accepted GROUP BY registration)
SELECT attempt, response_id, registration,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN attempt = 2 THEN 'write_failed'
            ELSE 'added' END AS notice,
       if(notice = 'added', worded.message, payload) AS message,
       if(attempt = 3, at_last, at_first) AS stored_response_id
FROM taken LEFT JOIN ({SUCCESS_MESSAGES_SQL}) worded USING (response_id)
           LEFT JOIN stored USING (registration)
"""

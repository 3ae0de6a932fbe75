"""Count job outcomes and build failure alerts.

Jobs continue when an item fails. Each item gets an ``ok`` flag and, on failure, a ``reason``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.text import format_message
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.session import run_concurrently

# Alert subject and message templates.
FAILURES_SUBJECT = "{job}: Ran With Failures"
FAILURES_MESSAGE = "{job} ran with {failed} errors.  Please check logs."
STOPPED_SUBJECT = "{job}: Failed"
NO_ENDPOINTS_MESSAGE = "{job}: No API endpoints returned."


def get_job_name(stage: str) -> str:
    """Return the job name used in a stage's alerts."""
    return f"data_{SOURCE}_{stage}"


def with_outcome(df: DataFrame, reason: Column) -> DataFrame:
    """Add the failure ``reason`` and an ``ok`` flag that is true when the reason is null."""
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def count_outcomes(outcomes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``total``, ``succeeded`` and ``failed`` per group, ignoring rows with a null ``ok``."""
    return outcomes.groupBy(*group_by).agg(
        F.count("ok").alias("total"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(~F.col("ok")).alias("failed"),
    )


def build_alerts(
    counts: DataFrame, stage: str, empty_message: str | None = None
) -> DataFrame:
    """Return the groups in ``counts`` that trigger an alert, with its ``subject`` and ``message``.

    Groups with failures always alert. Empty groups alert only if ``empty_message`` is set.
    """

    def format_alert(subject: str, message: str) -> Column:
        values = {"job": F.lit(get_job_name(stage)), "failed": F.col("failed")}
        return F.struct(
            format_message(subject, **values).alias("subject"),
            format_message(message, **values).alias("message"),
        )

    alert = F.when(
        F.col("failed") > 0, format_alert(FAILURES_SUBJECT, FAILURES_MESSAGE)
    )
    if empty_message:
        alert = alert.when(
            F.col("total") == 0, format_alert(STOPPED_SUBJECT, empty_message)
        )
    alerts = counts.withColumn("alert", alert).where(F.col("alert").isNotNull())
    return alerts.select(*counts.columns, "alert.*")


def write_counts_and_alerts(
    lake: Lake, stage: str, counts: DataFrame, empty_message: str | None = None
) -> None:
    """Write a stage's outcome counts to ``<stage>_counts`` and its alerts to ``<stage>_alerts``."""
    reports = {
        f"{stage}_counts": counts,
        f"{stage}_alerts": build_alerts(counts, stage, empty_message),
    }
    run_concurrently(
        lake.spark, [partial(lake.report, *entry) for entry in reports.items()]
    )

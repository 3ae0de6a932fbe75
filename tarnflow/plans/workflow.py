"""Run the end-to-end pipeline from API responses to the gold layer as resumable stages."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.columns import union_all
from tarnflow.plans import bronze, gold, outcomes, raw, silver
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.quality.evaluation import evaluate
from tarnflow.quality.rules import Rule
from tarnflow.quality.rulesets import SILVER_RULESETS
from tarnflow.schemas import API_FIELDS, TABLE_SCHEMAS
from tarnflow.session import create_local_dataframe, run_concurrently
from tarnflow.sources import filesystem
from tarnflow.sources.writers import BeforeWrite, append_parquet, unchanged

Stages = Mapping[str, Callable[[], object]]

_NOTICE_SCHEMA = "stage string, subject string, message string"


@dataclass(frozen=True)
class StopOn:
    """Controls which data errors fail a run. By default they are only reported."""

    failed_endpoint: bool = False
    unparsable_time: bool = False
    failed_rule: bool = False


class StageFailed(RuntimeError):
    """Raised when a stage fails. ``statuses`` holds the status of each stage reached."""

    def __init__(self, run: str, stage: str, statuses: dict[str, str]):
        super().__init__(f"Stage {stage!r} failed; resume with run name {run!r}")
        self.run = run
        self.stage = stage
        self.statuses = statuses


def run_stages(lake: Lake, stages: Stages) -> dict[str, str]:
    """Run the unfinished stages of ``lake.run`` in order and return every stage's status.

    A stage is ``done`` once its output and then its completion marker are written, and is
    ``skipped`` on later attempts. An error appends a notice to the ``failures`` report and raises
    :class:`StageFailed`.
    """
    statuses = {}
    for stage, stage_fn in stages.items():
        marker_path = lake.report_path(f"finished/{stage}")
        if filesystem.exists(lake.spark, marker_path):
            statuses[stage] = "skipped"
            continue
        try:
            stage_fn()
        except Exception as error:
            subject = outcomes.STOPPED_SUBJECT.format(job=outcomes.get_job_name(stage))
            notice_df = create_local_dataframe(
                lake.spark, [(stage, subject, str(error))], _NOTICE_SCHEMA
            )
            append_parquet(notice_df, lake.report_path("failures"))
            raise StageFailed(lake.run, stage, {**statuses, stage: "failed"}) from error
        filesystem.create_marker(lake.spark, marker_path)
        statuses[stage] = "done"
    return statuses


def raw_stage(
    lake: Lake,
    runs: DataFrame,
    fetches: DataFrame | None = None,
    must_succeed: bool = False,
) -> None:
    """Ingest the endpoints of ``runs``, fetching them unless recorded ``fetches`` are given."""
    outcomes_df = raw.ingest(
        lake, runs, raw.fetch_endpoints(runs) if fetches is None else fetches
    )
    counts = raw.count_outcomes_by_run(runs, outcomes_df)
    outcomes.write_counts_and_alerts(lake, "raw", counts, outcomes.NO_ENDPOINTS_MESSAGE)
    if must_succeed and not outcomes_df.where("NOT ok").isEmpty():
        raise RuntimeError(f"Endpoints failed; see {lake.report_path('raw_outcomes')}")


def bronze_stage(lake: Lake) -> None:
    """Convert the stored raw layer and register the bronze tables.

    Invalid documents only trigger an alert. A failed table write also fails the stage.
    """
    outcomes_df = bronze.refresh(lake, raw.read_landed_documents(lake), API_FIELDS)
    lake.register("bronze")
    if not outcomes_df.where(outcomes_df.reason == bronze.WRITE_FAILED).isEmpty():
        raise RuntimeError(
            f"Tables were not written; see {lake.report_path('bronze_outcomes')}"
        )


def silver_stage(lake: Lake, strict: bool = False) -> None:
    """Clean the stored bronze layer and register the silver tables.

    Empty and unmapped datasets only trigger an alert. A dataset refresh error fails the stage, so
    that gold is not built from a stale table and the next attempt retries the refresh.
    """
    outcomes_df = silver.refresh(lake, strict)
    lake.register("silver")
    failed_datasets = [
        row.dataset for row in outcomes_df.where("reason = 'error'").collect()
    ]
    if failed_datasets:
        raise RuntimeError(f"Could not refresh {', '.join(sorted(failed_datasets))}")


def run_quality_checks(
    lake: Lake, as_of: datetime, rulesets: Mapping[str, Sequence[Rule]]
) -> list[DataFrame]:
    """Evaluate each named catalog table's ruleset and write the results to ``quality/<table>``.

    A blog table that has never been published is treated as empty.
    """
    # A session catalog is not persistent, so a resumed run may need to re-register its tables.
    lake.register("bronze", "silver", refresh=False)

    def get_table(name: str) -> DataFrame:
        layer, _, dataset = name.partition("_")
        if lake.has_table(name) or dataset not in silver.RECIPES:
            return lake.table(name)
        empty_df = create_local_dataframe(lake.spark, [], TABLE_SCHEMAS[dataset])
        return silver.clean(dataset, empty_df) if layer == "silver" else empty_df

    def check_table(name: str) -> DataFrame:
        return lake.report(
            f"quality/{name}",
            evaluate(get_table(name), rulesets[name], get_table, as_of),
        )

    return run_concurrently(
        lake.spark, [partial(check_table, name) for name in rulesets]
    )


def quality_stage(
    lake: Lake,
    as_of: datetime,
    rulesets: Mapping[str, Sequence[Rule]] = SILVER_RULESETS,
    must_pass: bool = False,
) -> DataFrame:
    """Run quality checks and alert on failed rules, which fail the stage only if ``must_pass``."""
    results = union_all(run_quality_checks(lake, as_of, rulesets))
    counts = outcomes.count_outcomes(results.withColumnRenamed("passed", "ok"))
    outcomes.write_counts_and_alerts(lake, "quality", counts)
    if must_pass and not results.where("NOT passed").isEmpty():
        raise RuntimeError(f"Quality rules failed; see {lake.report_path('quality')}")
    return results


def gold_stage(lake: Lake, before_write: BeforeWrite = unchanged) -> None:
    """Build the gold layer from the stored silver layer and register it."""
    gold.rebuild(lake, before_write)
    lake.register("gold")


def build_stages_after_bronze(
    lake: Lake, as_of: datetime, stop_on: StopOn = StopOn()
) -> Stages:
    """Return the stages downstream of the stored bronze layer: silver, quality and gold."""
    return {
        "silver": partial(silver_stage, lake, stop_on.unparsable_time),
        "quality": partial(quality_stage, lake, as_of, must_pass=stop_on.failed_rule),
        "gold": partial(gold_stage, lake),
    }


def run_workflow(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    runs: DataFrame,
    fetches: DataFrame | None = None,
    database: str = SOURCE,
    run: str | None = None,
    stop_on: StopOn = StopOn(),
) -> DataFrame:
    """Run all stages for the endpoints of ``runs`` in the lake at ``root``; return the gold table.

    Each stage reads the stored output of its upstream stage. Pass the name of an earlier ``run``
    to resume it; a new name (the default) runs every stage.
    """
    lake = Lake(
        spark, root, database, run or f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    stages = {
        "raw": partial(raw_stage, lake, runs, fetches, stop_on.failed_endpoint),
        "bronze": partial(bronze_stage, lake),
        **build_stages_after_bronze(lake, as_of, stop_on),
    }
    run_stages(lake, stages)
    return lake.read("gold", gold.GOLD_TABLE)

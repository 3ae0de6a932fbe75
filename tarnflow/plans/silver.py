"""The silver layer: bronze tables with unused columns dropped and timestamps parsed.

Cleaning never adds or removes rows, and never shuffles.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.text import restore_ampersands
from tarnflow.functions.times import DATE_OR_TIMESTAMP_PATTERN, TIMESTAMP_PATTERN
from tarnflow.operators.columns import drop_columns, with_date_parts
from tarnflow.plans.lake import Lake
from tarnflow.plans.outcomes import count_outcomes, write_counts_and_alerts
from tarnflow.schemas import API_POST_KEY, TABLE_SCHEMAS
from tarnflow.session import create_local_dataframe, run_concurrently
from tarnflow.sources.readers import read_parquet_recursive
from tarnflow.sources.writers import WriteReport, replace_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for one dataset."""

    drop: tuple[str, ...] = ()
    rename: tuple[tuple[str, str], ...] = ()
    unescape: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    time_shape: str = TIMESTAMP_PATTERN


# Cleaning specs by dataset. Only these datasets are published to silver.
RECIPES = {
    "posts": CleaningSpec(
        drop=(
            "post_date_gmt",
            "post_excerpt",
            "comment_status",
            "ping_status",
            "post_name",
            "to_ping",
            "pinged",
            "post_modified_gmt",
            "post_content_filtered",
            "guid",
            "menu_order",
            "post_mime_type",
            "comment_count",
        ),
        rename=((API_POST_KEY, "id"),),
        times=("post_date", "post_modified"),
    ),
    "statistics_pages": CleaningSpec(
        times=("date",), time_shape=DATE_OR_TIMESTAMP_PATTERN
    ),
    "term_relationship": CleaningSpec(drop=("term_order",)),
    "term_taxonomy": CleaningSpec(drop=("description", "parent")),
    "terms": CleaningSpec(drop=("term_group",), unescape=("name",)),
}

_OUTCOME_SCHEMA = (
    "dataset string, ok boolean, reason string, rows_in bigint, columns_in bigint, "
    "rows_out bigint, columns_out bigint"
)


class _RefreshOutcome(NamedTuple):
    dataset: str
    ok: bool
    reason: str | None
    rows_in: int | None = None
    columns_in: int | None = None
    rows_out: int | None = None
    columns_out: int | None = None


def is_mapped(dataset: Column) -> Column:
    """Return whether a dataset has a cleaning spec. Never null."""
    return F.coalesce(dataset.isin(*RECIPES), F.lit(False))


def clean(dataset: str, bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Apply a dataset's recipe. Unparsable time text gives null, or fails the job if ``strict``."""
    spec = RECIPES[dataset]
    silver = drop_columns(bronze, spec.drop).withColumnsRenamed(dict(spec.rename))
    for name in spec.unescape:
        silver = silver.withColumn(name, restore_ampersands(F.col(name)))
    for name in spec.times:
        silver = with_date_parts(silver, name, spec.time_shape, strict)
    return silver


def publish(
    lake: Lake,
    dataset: str,
    bronze: DataFrame,
    strict: bool = False,
    allow_empty: bool = False,
) -> WriteReport:
    """Overwrite a dataset's silver table. By default, empty input leaves the table unchanged."""
    silver = clean(dataset, bronze, strict)
    return replace_table(silver, lake.path("silver", dataset), allow_empty=allow_empty)


def publish_all(
    lake: Lake, tables: Mapping[str, DataFrame], allow_empty: bool = False
) -> dict[str, WriteReport]:
    """Publish multiple bronze tables to silver concurrently."""
    jobs = [
        partial(publish, lake, *entry, allow_empty=allow_empty)
        for entry in tables.items()
    ]
    return dict(zip(tables, run_concurrently(lake.spark, jobs), strict=True))


def read(lake: Lake, dataset: str) -> DataFrame:
    """Read a silver dataset's Parquet files recursively, or return no rows if it is unpublished."""
    if lake.has_dataset("silver", dataset):
        folders = [lake.path("silver", dataset)]
        return read_parquet_recursive(lake.spark, folders, merge_schema=False)
    return clean(
        dataset, create_local_dataframe(lake.spark, [], TABLE_SCHEMAS[dataset])
    )


def refresh(lake: Lake, strict: bool = False) -> DataFrame:
    """Publish every bronze dataset to silver and return the stored outcomes.

    A dataset that is ``empty`` or ``unmapped``, or whose job ends in an ``error``, keeps its
    existing table and does not block the others. A single alert is written if any dataset fails.
    """
    jobs = [
        partial(_refresh_dataset, lake, dataset, strict)
        for dataset in lake.datasets("bronze")
    ]
    results = create_local_dataframe(
        lake.spark, run_concurrently(lake.spark, jobs), _OUTCOME_SCHEMA
    )
    outcomes = lake.report("silver_outcomes", results)
    write_counts_and_alerts(lake, "silver", count_outcomes(outcomes))
    return outcomes


def _refresh_dataset(lake: Lake, dataset: str, strict: bool) -> _RefreshOutcome:
    try:
        return _write_dataset(lake, dataset, strict)
    except Exception:
        _log.exception("Could not refresh silver dataset %s", dataset)
        return _RefreshOutcome(dataset, False, "error")


def _write_dataset(lake: Lake, dataset: str, strict: bool) -> _RefreshOutcome:
    bronze = lake.read("bronze", dataset)
    column_count = len(bronze.columns)
    empty_outcome = _RefreshOutcome(dataset, False, "empty", 0, column_count)
    if dataset not in RECIPES:
        row_count = bronze.count()
        return (
            _RefreshOutcome(dataset, False, "unmapped", row_count, column_count)
            if row_count
            else empty_outcome
        )
    try:
        silver = clean(dataset, bronze, strict)
        report = replace_table(silver, lake.path("silver", dataset), allow_empty=False)
    except Exception:
        # An empty dataset's schema does not have to match its cleaning spec.
        if bronze.isEmpty():
            return empty_outcome
        raise
    if not report.replaced:
        return empty_outcome
    # Cleaning keeps every row, so the written row count is also the input row count.
    return _RefreshOutcome(
        dataset, True, None, report.rows, column_count, report.rows, len(silver.columns)
    )

"""The raw layer: the latest valid JSON document for each site and dataset."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.documents import is_valid_json, is_empty_document
from tarnflow.functions.paths import dataset_name_from_url
from tarnflow.functions.text import format_message
from tarnflow.functions.times import epoch_micros
from tarnflow.operators.columns import union_all, with_column_evaluated_once
from tarnflow.operators.joins import bloom_filter_join, with_exists_flag
from tarnflow.operators.keyed import get_latest_per_key
from tarnflow.operators.sizing import repartition_if_small, materialize_for_size_stats
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.plans.outcomes import count_outcomes, with_outcome
from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.session import create_local_dataframe
from tarnflow.sources import rest
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.workspace import materialize

ENTRY_KEY = ("run_id", "position")
ENTRY_ORDER = ("started_at", *ENTRY_KEY)

_DOCUMENT_SCHEMA = (
    "site string, dataset string, started_at timestamp_ntz, run_id bigint, position int, "
    "fetch_id bigint, content string"
)


def get_document_table(lake: Lake) -> KeyedTable:
    """Return the raw table, stored as JSON Lines with one unmodified response body per line.

    One file per document would create millions of small files, so documents share files and are
    upserted by key.
    """
    path = lake.path("raw", SOURCE)
    order_by = (*ENTRY_ORDER, "fetch_id")
    return KeyedTable(
        lake.spark, path, _DOCUMENT_SCHEMA, ("site", "dataset"), order_by, "json"
    )


def read_landed_documents(lake: Lake) -> DataFrame:
    """Read the current raw documents as bronze input: ``path``, ``dataset`` and ``content``."""
    path = format_message(
        SOURCE + "/{site}/{dataset}/{dataset}.json",
        site=F.col("site"),
        dataset=F.col("dataset"),
    )
    return (
        get_document_table(lake).read().select(path.alias("path"), "dataset", "content")
    )


def create_single_run(
    spark: SparkSession, site: str, endpoints: str, started_at: datetime
) -> DataFrame:
    """Create a one-row extract runs DataFrame for a site's comma-separated ``endpoints``."""
    run = int(f"{started_at:%Y%m%d%H%M%S}"), site, started_at, endpoints
    return create_local_dataframe(spark, [run], TABLE_SCHEMAS["extract_runs"])


def expand_endpoints(runs: DataFrame) -> DataFrame:
    """Explode each run's comma-separated endpoints into rows with a position, URL and dataset.

    Entries are not trimmed. A list with only empty entries produces no rows.
    """
    run_columns = ("run_id", "site", "started_at")
    entries = runs.where(F.col("endpoints").rlike("[^,]")).select(
        *run_columns, F.posexplode(F.split("endpoints", ",")).alias("index", "url")
    )
    return entries.select(
        *run_columns,
        (F.col("index") + 1).alias("position"),
        "url",
        dataset_name_from_url(F.col("url")).alias("dataset"),
    )


def has_dataset_name(dataset: Column) -> Column:
    """Return whether a dataset name contains a non-whitespace character."""
    return dataset.rlike(r"\S")


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add a ``problem`` column with the failure reason, or null for a valid response."""
    status, body = F.col("status"), F.col("body")
    failure_reason = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "bad_status")
        .when(is_empty_document(body), "empty")
        .when(~is_valid_json(body), "bad_json")
    )
    return with_column_evaluated_once(
        repartition_if_small(fetches), "problem", failure_reason
    )


def build_endpoint_requests(runs: DataFrame) -> DataFrame:
    """Return distinct ``run_id``, ``site`` and ``url`` rows for endpoints with a dataset name."""
    entries = expand_endpoints(runs).where(has_dataset_name(F.col("dataset")))
    return entries.select("run_id", "site", "url").distinct()


def fetch_endpoints(
    runs: DataFrame,
    transport_factory: Callable[[], rest.Transport] = rest.http_transport,
    policy: rest.FetchPolicy = rest.FetchPolicy(),
) -> DataFrame:
    """Eagerly call the endpoints in ``runs`` and return the fetches for :func:`ingest`."""
    fetches = rest.fetch(build_endpoint_requests(runs), transport_factory, policy)
    # A fetch ID only needs to order requests to the same URL within a run.
    return fetches.withColumn("fetch_id", epoch_micros(F.col("fetched_at")))


def compute_entry_outcomes(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute the outcome of each endpoint entry in each run from its latest fetch."""
    request_key = ["run_id", "url"]
    classified = classify_fetches(fetches).select(*request_key, "fetch_id", "problem")
    latest_fetches = get_latest_per_key(classified, request_key, ["fetch_id"])
    entries = expand_endpoints(runs).join(latest_fetches, request_key, "left")
    reason = (
        F.when(~has_dataset_name(F.col("dataset")), "no_name")
        .when(F.col("fetch_id").isNull(), "no_response")
        .otherwise(F.col("problem"))
    )
    return with_outcome(entries, reason).drop("problem")


def count_outcomes_by_run(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count outcomes per run, including runs with no entries."""
    run_key = ("run_id", "site")
    return count_outcomes(
        union_all([outcomes.select(*run_key, "ok"), runs.select(*run_key)]), run_key
    )


def ingest(lake: Lake, runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert the latest valid response per site and dataset, and return the stored outcomes.

    ``landed`` flags the entries selected from these runs. Failed entries and older runs never
    overwrite an existing document. Deduplication runs without the response bodies, so very few
    discarded bodies are shuffled.
    """
    entries = materialize(compute_entry_outcomes(runs, fetches))
    latest_valid = materialize_for_size_stats(
        get_latest_per_key(entries.where("ok"), ["site", "dataset"], ENTRY_ORDER)
    )
    bodies = fetches.select("fetch_id", "run_id", "url", F.col("body").alias("content"))
    documents = bloom_filter_join(
        bodies, latest_valid, ["fetch_id", "run_id", "url"], "inner"
    )
    get_document_table(lake).upsert(documents, unique=True)
    return lake.report(
        "raw_outcomes",
        with_exists_flag(entries, latest_valid.select(*ENTRY_KEY), "landed"),
    )

"""Call HTTP endpoints in parallel from the executors."""

import random
import sys
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnflow.workspace import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a request row and a timeout in seconds. Returns status and body, or raises an OSError.
Transport = Callable[[Mapping[str, Any], float], tuple[int, str | None]]

RESPONSE_SCHEMA = (
    "fetched_at timestamp_ntz, status int, elapsed_ms bigint, body string, error string, "
    "attempts int"
)

TRANSIENT_STATUSES = frozenset({429, 500, 502, 503, 504})

_RESPONSES_HELD_PER_THREAD = 16


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, retry and per-task concurrency settings for a fetch."""

    timeout_seconds: float = 30.0
    retries: int = 3
    first_backoff_seconds: float = 1.0
    calls_per_task: int = 4


def http_transport() -> Transport:
    """Create a transport that sends a GET to each row's ``url`` and reuses connections."""
    import requests

    session = requests.Session()

    def get(request: Mapping[str, Any], timeout: float) -> tuple[int, str]:
        response = session.get(request["url"], timeout=timeout)
        if "charset=" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8"
        return response.status_code, response.text.removeprefix("\ufeff")

    return get


def call_endpoint(
    transport: Transport, request: Mapping[str, Any], policy: FetchPolicy
) -> dict[str, Any]:
    """Send one request, retrying transient failures with exponential backoff and jitter."""
    for attempt in range(policy.retries + 1):
        if attempt:
            time.sleep(
                random.uniform(0, policy.first_backoff_seconds * 2 ** (attempt - 1))
            )
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        start_time = time.monotonic()
        status = body = error = None
        try:
            status, body = transport(request, policy.timeout_seconds)
            is_transient = status in TRANSIENT_STATUSES
        except (OSError, ValueError) as exc:
            error = f"{type(exc).__name__}: {exc}"
            is_transient = not isinstance(exc, ValueError)
        if not is_transient:
            break
    return {
        "fetched_at": fetched_at,
        "status": status,
        "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
        "body": body,
        "error": error,
        "attempts": attempt + 1,
    }


def fetch(
    requests_df: DataFrame,
    transport_factory: Callable[[], Transport] = http_transport,
    policy: FetchPolicy = FetchPolicy(),
    tasks: int | None = None,
) -> DataFrame:
    """Send one request per row of ``requests_df``, and return each row with its response.

    A failed request gets a null ``status`` and an ``error`` instead of failing the job. At most
    ``tasks * policy.calls_per_task`` requests run concurrently. The responses are materialized, so
    reusing the result does not call the endpoints again.
    """
    spark = requests_df.sparkSession
    schema = StructType([*requests_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    chunk_size = policy.calls_per_task * _RESPONSES_HELD_PER_THREAD

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread_local = threading.local()

        def fetch_row(request: dict[str, Any]) -> dict[str, Any]:
            if not hasattr(thread_local, "transport"):
                thread_local.transport = transport_factory()
            return {**request, **call_endpoint(thread_local.transport, request, policy)}

        with ThreadPoolExecutor(policy.calls_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    rows = list(
                        pool.map(fetch_row, batch.slice(offset, chunk_size).to_pylist())
                    )
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned_df = requests_df.repartition(
        tasks or spark.sparkContext.defaultParallelism
    )
    return materialize(repartitioned_df.mapInArrow(fetch_partition, schema))

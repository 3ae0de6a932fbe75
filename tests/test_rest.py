"""Tests for the REST source, using stub transports and fake responses with no network access."""

import io
import uuid
from datetime import datetime

import pytest
import requests

from tarnflow.plans import raw
from tarnflow.session import create_local_dataframe
from tarnflow.sources import rest
from tests.support import rows

NO_BACKOFF_POLICY = rest.FetchPolicy(first_backoff_seconds=0)


def make_stub_transport(*responses):
    remaining = list(responses)

    def transport(request, timeout):
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response, "body"

    return transport


@pytest.mark.parametrize(
    ("answers", "status", "error"),
    [
        ([200], 200, None),
        ([404], 404, None),
        ([503, TimeoutError("slow"), 200], 200, None),
        ([429] * 4, 429, None),
        ([TimeoutError("slow")] * 4, None, "TimeoutError: slow"),
        ([ValueError("no scheme")], None, "ValueError: no scheme"),
    ],
)
def test_only_transient_failures_are_retried(answers, status, error):
    result = rest.call_endpoint(make_stub_transport(*answers), {}, NO_BACKOFF_POLICY)
    assert (result["status"], result["error"], result["attempts"]) == (
        status,
        error,
        len(answers),
    )


def test_retries_use_exponential_backoff(monkeypatch):
    max_delays = []
    monkeypatch.setattr(
        rest.random, "uniform", lambda low, high: max_delays.append(high) or 0
    )
    rest.call_endpoint(make_stub_transport(*[500] * 4), {}, rest.FetchPolicy())
    assert max_delays == [1, 2, 4]


def test_http_transport_sends_get_with_timeout_and_decodes_utf8(monkeypatch):
    sent_requests = []

    def stub_send(adapter, request, timeout, **kwargs):
        sent_requests.append((request.method, request.url, timeout))
        response = requests.Response()
        response.status_code, response.raw = 200, io.BytesIO(
            '["é"]'.encode("utf-8-sig")
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", stub_send)
    request = {"url": "https://blog.example/api/"}
    result = rest.call_endpoint(rest.http_transport(), request, rest.FetchPolicy())
    assert (result["status"], result["body"]) == (200, '["é"]')
    assert sent_requests == [("GET", "https://blog.example/api/", 30)]


def test_malformed_url_returns_error_row(spark):
    urls = create_local_dataframe(spark, [("no scheme",)], "url string")
    (row,) = rest.fetch(urls, tasks=1).collect()
    assert (row.status, row.attempts) == (None, 1)
    assert "no scheme" in row.error


def test_each_endpoint_is_called_once_when_result_is_reused(lake, table, tmp_path):
    def stub_transport(request, timeout):
        (tmp_path / f"call-{uuid.uuid4()}").touch()
        return (404, "") if "terms" in request["url"] else (200, '[{"ID": 1}]')

    endpoints = "h/posts_1/,h/terms_1/,h/posts_1/,nameless"
    run = {
        "run_id": 1,
        "site": "s",
        "started_at": datetime(2025, 1, 1),
        "endpoints": endpoints,
    }
    runs = table("extract_runs", run)
    outcomes = raw.ingest(lake, runs, raw.fetch_endpoints(runs, lambda: stub_transport))
    assert rows(outcomes.select("position", "reason", "landed")) == [
        (1, None, False),
        (2, "bad_status", False),
        (3, None, True),
        (4, "no_name", False),
    ]
    assert len(list(tmp_path.glob("call-*"))) == 2

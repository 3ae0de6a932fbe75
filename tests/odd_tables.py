"""Generators for small input tables with many ties, nulls, duplicates, cycles and boundary values.

All content, including the malformed JSON, is synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tarnflow.schemas import POST_FIELDS

# IDs above this value can lose precision when cast to double.
LARGE_ID_BASE = 2**53

# 02:30 on this date falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

TEXTS = [None, "", " ", "a", "A", 'q"\\/\n\t', "&amp;amp;"]
TEXTS += ["é", "e\u0301", "\U0001f600", "\uffee"]
POST_TYPES = [
    *["post"] * 8,
    *["revision"] * 5,
    "post_series",
    "Post",
    "repost",
    " post",
    "",
    None,
]
VALID_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    str(DST_GAP_TIMESTAMP),
    "2025-03-02 00:00:00",
    "2025-03-05 12:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2023-02-29 00:00:00",
    "2024-01-01",
    "2024-01-01T00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:00\n",
    "2024-1-1 0:0:0",
    "2026-01-01 00:00:00",
    "2026-01-01 00:00:01",
    "2020-12-31 23:59:59",
    "1500-03-01 00:00:00",
]
EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "[]",
    " [ ]\n",
    "{}",
    "null",
    "0",
    "-0.0",
    "false",
    '""',
    "true",
    "7",
    '"text"',
    '{"code":"busy"}',
    "<html>",
    '[{"a":1}',
    '[{"a":1}] x',
    '{"a":1}\n{"a":2}',
    "[{'a':1}]",
    "[1,2]",
    '[{"a":1},null]',
    '[{"a":1},[]]',
    '[[{"a":1}]]',
    "[{}]",
    '[{"a":1}],null]}',
]
EDGE_CASE_VALUES = [
    None,
    "",
    " 7",
    "7\n",
    "+7",
    "007",
    "-3",
    -3,
    "1.5",
    1.5,
    7.0,
    "1e3",
    "n/a",
    "٣",
    True,
    "true",
    2**63 - 1,
    2**63,
    str(2**63),
    [1],
    {"a": 1},
]
EDGE_CASE_OBJECT_KEYS = [
    None,
    "",
    "txt",
    "in/iTunes-2025-02-01.txt.gz",
    "in/iTunes-2025-02-01.txt/",
    "in/other.csv",
    "iTunes/itunes-2025-02-01.txt",
    "2025-02-01/iTunes-2025-2-1.txt",
    "iTunes-2025-02-01.txt\n",
    "iTunes-9999-99-99.TXT",
    "iTunes-12025-03-011.txt",
    "iTunes-2025-02-30-2025-03-20.txt",
    "iTunes-٢٠٢٥-٠٢-٠١.txt",
    "曲/iTunes música 2025-03-15.Txt",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    runs, fetches = _make_runs_and_fetches(rng)
    return {
        "posts": _inject_duplicates(
            rng, [_make_post(rng, index) for index in range(60)]
        ),
        "statistics_pages": _inject_duplicates(
            rng, [_make_statistics_row(rng, index) for index in range(500)]
        )
        + _make_valid_month(),
        "statistics_updates": _inject_duplicates(
            rng, [_make_statistics_update(rng, index) for index in range(150)]
        ),
        "terms": [
            {
                "term_id": n,
                "name": rng.choice(TEXTS),
                "slug": rng.choice(TEXTS),
                "term_group": 0,
            }
            for n in range(2, 20)
        ],
        "term_taxonomy": [_make_term_taxonomy(rng, index) for index in range(24)],
        "term_relationship": _inject_duplicates(rng, _make_term_relationships(rng)),
        "extract_runs": runs,
        "api_fetches": fetches,
        "raw_objects": _make_raw_objects(rng),
        "object_events": _inject_duplicates(
            rng, [_make_upload_event(rng, index) for index in range(300)]
        ),
        "vehicle_responses": _inject_duplicates(
            rng, [_make_vehicle_response(rng, index) for index in range(250)]
        ),
    }


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: list, probability: float = 0.2
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _inject_duplicates(rng: Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_post(rng: Random, index: int) -> dict:
    return {
        **{
            name: rng.choice(TEXTS)
            for name, dtype in POST_FIELDS.items()
            if dtype == "string"
        },
        "id": LARGE_ID_BASE + index,
        "post_type": "post" if index < 4 else rng.choice(POST_TYPES),
        "post_status": _maybe_edge_case(rng, "publish", ["draft", "Publish", None]),
        "post_parent": rng.choice(
            [
                None,
                0,
                -1,
                LARGE_ID_BASE + index,
                *[LARGE_ID_BASE + index - 1] * 3,
                LARGE_ID_BASE,
                LARGE_ID_BASE + 1,
            ]
        ),
        "post_date": _maybe_edge_case(
            rng, rng.choice(VALID_TIMESTAMPS), EDGE_CASE_TIMESTAMPS, 0.4
        ),
        "post_modified": rng.choice(VALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS),
        "guid": _maybe_edge_case(rng, f"g{index}", [None, "", "g0", "g1"], 0.4),
        "pinged": _maybe_edge_case(
            rng, "\n".join(f"g{rng.randrange(9)}" for _ in range(3)), [None, "", "\n"]
        ),
        "menu_order": rng.choice([None, -(2**63), 2**63 - 1]),
    }


def _make_statistics_row(rng: Random, index: int) -> dict:
    edge_case_dates = [
        None,
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23),
        datetime(2026, 1, 1),
    ]
    edge_case_dates += [
        datetime(2026, 1, 1, 0, 0, 1),
        datetime(2025, 6, 30),
        datetime(2024, 12, 31),
    ]
    query_strings = [
        "?",
        "?utm_source=News",
        "?a=1&utm_source=NEWS&utm_source=x",
        "?utm_source=&a",
    ]
    query_strings += [
        "?x_utm_source=a",
        "?a?utm_source=b",
        "&utm_source=c",
        "?utm_source=a?b= É%20\n",
    ]
    post_index = _maybe_edge_case(rng, rng.randrange(4), list(range(70)), 0.4)
    path = f"/p{post_index + _maybe_edge_case(rng, 0, [1], 0.3)}/{_maybe_edge_case(rng, '', query_strings, 0.4)}"
    day = datetime(2025, 2, 15) + timedelta(days=rng.randrange(45))
    return {
        "page_id": LARGE_ID_BASE + index,
        "uri": _maybe_edge_case(rng, path, [None, "", "?utm_source=z"], 0.03),
        "type": _maybe_edge_case(rng, "post", [None, "", "404"]),
        "date": _maybe_edge_case(rng, day, edge_case_dates),
        "count": _maybe_edge_case(
            rng, rng.randrange(1, 4), [None, 0, -1, 999, 1000, 10, 15]
        ),
        "id": _maybe_edge_case(rng, LARGE_ID_BASE + post_index, [None, 0, -1], 0.1),
    }


def _make_valid_month() -> list[dict]:
    """Build a month of rows that passes the quality rules at exactly the maximum orphan ratio."""
    row = {"uri": "/p0/", "type": "post", "date": datetime(2023, 5, 1), "count": 1}
    return [
        {**row, "page_id": index, "id": LARGE_ID_BASE if index else 0}
        for index in range(10)
    ]


def _random_timestamp(rng: Random, num_intervals: int) -> datetime:
    """Return a timestamp on or near a 30-minute boundary, so ties and exact gaps are common."""
    offset = _maybe_edge_case(rng, 0, [1, -1, 999_999, 1_000_000])
    return DST_GAP_TIMESTAMP + timedelta(
        minutes=30 * rng.randrange(-3, num_intervals), microseconds=offset
    )


def _make_statistics_update(rng: Random, index: int) -> dict:
    row = _make_statistics_row(rng, rng.randrange(460, 520))
    return {**row, "update_id": index, "extracted_at": _random_timestamp(rng, 4)}


def _make_term_taxonomy(rng: Random, index: int) -> dict:
    return {
        "term_taxonomy_id": 100 + index,
        "term_id": rng.randrange(1, 16),
        "taxonomy": _maybe_edge_case(
            rng, ("category", "post_tag")[index % 2], ["nav_menu", "Category"], 0.1
        ),
        "description": rng.choice(TEXTS),
        "parent": _maybe_edge_case(rng, rng.randrange(1, 18), [0, 0, 0, None, -1], 0.3),
    }


def _make_term_relationships(rng: Random) -> list[dict]:
    pairs = {
        (LARGE_ID_BASE + rng.randrange(62), 100 + rng.randrange(26)) for _ in range(400)
    }
    return [
        {"object_id": a, "term_taxonomy_id": b, "term_order": 0}
        for a, b in sorted(pairs)
    ]


def _record(rng: Random, dataset: str) -> dict:
    key = rng.choice([int, str])(LARGE_ID_BASE + rng.randrange(5))
    if dataset == "posts":
        record = {
            "ID": key,
            "post_title": rng.choice(["007", "007", "é/"]),
            "post_status": "publish",
        }
        record |= {
            "post_type": "post",
            "post_parent": "0",
            "post_date": rng.choice(VALID_TIMESTAMPS[:2]),
        }
    elif dataset == "statistics_pages":
        day = _maybe_edge_case(
            rng, "2025-03-09", ["2025-02-30", "2025-03-09 00:00:00", "2025-3-9"]
        )
        record = {
            "page_id": "1",
            "uri": "/é/",
            "type": "404",
            "date": day,
            "count": 3,
            "id": key,
        }
    else:
        record = {
            "seen_at": rng.choice(["2025-03-09", str(DST_GAP_TIMESTAMP)]),
            "born": "2025-03-09",
        }
        record |= {
            "rate": rng.choice([1, "1.5", "2e-3"]),
            "whole": 7.0,
            "huge": 2**63,
            "none": None,
        }
        return record | {
            "flag": rng.random() < 0.5,
            "said": "true",
            "n": rng.choice(["-07", 8]),
        }
    record = {
        name: _maybe_edge_case(rng, value, EDGE_CASE_VALUES, 0.1)
        for name, value in record.items()
    }
    record.pop(_maybe_edge_case(rng, None, list(record)), None)
    return record | _maybe_edge_case(
        rng, {}, [{"Id": "1"}, {"extra": None}, {"Type": "x"}, {"a.b c": 1}]
    )


def _make_json_document(rng: Random, dataset: str) -> str | None:
    records = [_record(rng, dataset) for _ in range(rng.randrange(1, 7))]
    return _maybe_edge_case(
        rng, json.dumps(records, indent=rng.choice([None, 1])), EDGE_CASE_DOCUMENTS, 0.3
    )


def _make_runs_and_fetches(rng: Random) -> tuple[list[dict], list[dict]]:
    edge_case_urls = [
        "",
        " ",
        "posts_x",
        "h/_x/",
        "h/ \t_x/",
        "h/api_v1/posts_x",
        " h/posts/",
        "h/a.b_c_/",
    ]
    runs, fetches = [], []
    for run_id in rng.sample(range(40), 40):
        site = rng.choice(["a", "A", "b/c"])
        datasets = ["posts", "statistics_pages", *rng.choices(["posts", "visits"], k=2)]
        urls = [
            _maybe_edge_case(rng, f"h/{name}_x/", edge_case_urls) for name in datasets
        ]
        endpoints = _maybe_edge_case(rng, ",".join(urls), [None, "", ",,"], 0.1)
        started_at = _random_timestamp(rng, 3)
        runs.append(
            {
                "run_id": run_id,
                "site": site,
                "started_at": started_at,
                "endpoints": endpoints,
            }
        )
        for dataset, url in zip(datasets, urls, strict=True):
            for _ in range(_maybe_edge_case(rng, 1, [0, 2])):
                status = _maybe_edge_case(rng, 200, [None, 204, 500], 0.1)
                body = _make_json_document(rng, dataset)
                api_call = {
                    "run_id": run_id,
                    "site": site,
                    "url": url,
                    "status": status,
                    "body": body,
                }
                fetches.append(
                    api_call
                    | {
                        "fetched_at": _random_timestamp(rng, 5),
                        "elapsed_ms": rng.randrange(30),
                    }
                )
    rng.shuffle(fetches)
    return runs, [fetch | {"fetch_id": index} for index, fetch in enumerate(fetches)]


def _make_raw_objects(rng: Random) -> list[dict]:
    contents = {
        f"blog_api/odd{n}/statistics_pages.json": text
        for n, text in enumerate(EDGE_CASE_DOCUMENTS)
    }
    for index in range(30):
        dataset = rng.choice(["posts", "statistics_pages", "visits"])
        contents[f"blog_api/s{index}/{dataset}.json"] = _make_json_document(
            rng, dataset
        )
    for name in (
        ".json",
        "...json",
        "_a=*.json",
        "Visits.json",
        "v.2.json",
        "vjson",
        "v.JSON",
    ):
        contents[f"blog_api/s/{name}"] = '[{"a": 1}]'
    contents["archive/blog_api/posts.json"] = '[{"a": 1}]'
    return [
        {"path": path, "modified_at": DST_GAP_TIMESTAMP, "content": text}
        for path, text in contents.items()
    ]


def _make_upload_event(rng: Random, index: int) -> dict:
    key = _maybe_edge_case(
        rng,
        f"in/iTunes-2025-03-{rng.randrange(1, 30):02}.txt",
        EDGE_CASE_OBJECT_KEYS,
        0.4,
    )
    detail = {
        "bucket": _maybe_edge_case(
            rng, {"name": rng.choice("aA")}, [None, {"name": None}], 0.1
        ),
        "object": _maybe_edge_case(
            rng,
            {"key": key, "size": _maybe_edge_case(rng, index, [None])},
            [None],
            0.05,
        ),
        "requester": rng.choice(["u", "u", "U", "", None]),
    }
    return {
        "event_id": LARGE_ID_BASE + index,
        "event_time": _random_timestamp(rng, 40),
        "detail_type": _maybe_edge_case(
            rng, "Object Created", ["Object Deleted", "object created"]
        ),
        "detail": _maybe_edge_case(rng, detail, [None], 0.03),
    }


def _make_vehicle_response(rng: Random, index: int) -> dict:
    body = {
        "make": rng.choice(TEXTS),
        "yearOfManufacture": rng.choice([2020, "2020", 2021]),
        "engineCapacity": 1598,
        "co2Emissions": rng.choice([0, 120, "130", None]),
        "fuelType": rng.choice(["PETROL", "petrol", None]),
        "markedForExport": rng.random() < 0.2,
        "colour": "RED",
    }
    body = {
        name: _maybe_edge_case(rng, value, EDGE_CASE_VALUES, 0.1)
        for name, value in body.items()
    }
    edge_case_bodies = [
        None,
        {},
        [body],
        json.dumps(body),
        {"MAKE": "x", "previous": body},
    ]
    payload = {
        "body": _maybe_edge_case(rng, body, edge_case_bodies),
        "statusCode": _maybe_edge_case(
            rng, 200, ["200", 200.0, 404, 200.5, None, [200], True]
        ),
    }
    payload.pop(_maybe_edge_case(rng, None, list(payload), 0.1), None)
    text = json.dumps(payload)
    return {
        "response_id": LARGE_ID_BASE + index,
        "registration": _maybe_edge_case(
            rng, f"R{rng.randrange(25)}", [None, "", "r1", " R1"]
        ),
        "received_at": _random_timestamp(rng, 3),
        "payload": _maybe_edge_case(
            rng, text, [*EDGE_CASE_DOCUMENTS, text[:-1], text + "}", f"[{text}]"], 0.15
        ),
    }

"""Tests that compare reports on small synthetic tables with manually calculated results."""

from datetime import date, datetime

import pytest

from tarnflow.queries import get_all_queries
from tests.support import assert_same_rows, write_tables


def january(day):
    return date(2025, 1, day)


def february(day):
    return date(2025, 2, day)


def december(day):
    return datetime(2025, 12, day)


PUBLISHED_POST = {
    "post_type": "post",
    "post_status": "publish",
    "post_date": "2025-01-20 08:00:00",
}
POSTS = [
    *(
        {"id": post_id, "post_title": title, **PUBLISHED_POST}
        for post_id, title in enumerate("ABC", 1)
    ),
    {
        "id": 4,
        "post_type": "revision",
        "post_parent": 1,
        "post_date": "2025-01-30 00:00:00",
    },
]
# Post 1 has two views per day for seven days, a one-day gap, and then ten views.
VIEWS = [
    *((1, january(day), 2, "/a") for day in range(25, 32)),
    (1, february(2), 10, "/a?utm_source=News"),
    (2, february(2), 30, "/b?x&utm_source=NEWS"),
    (2, None, 99, "/b"),
    (4, february(2), 5, "/c?utm_source="),
]
# Daily extracts of posts from a single site.
EXTRACTS = [
    (
        200,
        '[{"ID":1,"post_title":"A","n":"1.50"},{"ID":"2","post_title":"B","n":1.50}]',
    ),
    (200, '[{"ID":1,"post_title":"A","n":1.50},{"ID":2,"n":"1.5","m":{"k":1,"k":2}}]'),
    (200, '[{"ID":1,"post_title":"A","n":1.50}]'),
    (200, '[{"ID":1'),
    (500, "é"),
    (None, None),
]

EXPECTED = {
    "post_daily_views": [
        *((1, january(24 + n), 2, 2 * n, 2 * n) for n in range(1, 8)),
        (1, february(2), 10, 20, 24),
        (2, february(2), 30, 30, 30),
    ],
    "post_performance": [
        (1, "A", 24, 8, january(25), february(2), february(2), 7),
        (2, "B", 30, 1, february(2), february(2), february(2), 1),
        (3, "C", 0, 0, None, None, None, 0),
    ],
    "top_posts_monthly": [
        (january(1), 1, 1, "A", 14, 0, 1.0),
        (february(1), 1, 2, "B", 30, 0, 0.75),
        (february(1), 2, 1, "A", 10, 14, 0.25),
    ],
    "views_calendar_rollup": [
        *(("day", 2025, 1, day, 2, 1) for day in range(25, 32)),
        ("day", 2025, 2, 2, 40, 2),
        ("month", 2025, 1, None, 14, 1),
        ("month", 2025, 2, None, 40, 2),
        ("year", 2025, None, None, 54, 2),
        ("all", None, None, None, 54, 2),
    ],
    "publish_cohort_views": [
        (january(1), 0, 3, 1, 14, 14 / 3),
        (january(1), 1, 3, 2, 40, 40 / 3),
    ],
    "campaign_traffic": [
        (january(1), None, 14, 1),
        (february(1), "news", 40, 2),
        (february(1), None, 5, 1),
    ],
    "view_spikes": [(1, february(2), 10, 7, 2.0)],
    "views_by_revision": [
        (1, None, 10, january(25), january(29)),
        (1, 4, 14, january(30), february(2)),
        (2, None, 30, february(2), february(2)),
    ],
    "posts_snapshot_diff": [
        (2, 2, "s", "changed", ["m", "n", "post_title"]),
        (3, 2, "s", "removed", []),
    ],
    "posts_history": [
        ("s", 1, 1, "A", None, december(1), None),
        ("s", 2, 1, "B", None, december(1), december(2)),
        ("s", 2, 2, None, None, december(2), december(3)),
    ],
    "schema_drift": [
        (2, "m", "s", "posts", 1, "added"),
        (3, "m", "s", "posts", 2, "removed"),
    ],
    "dataset_freshness": [("s", "posts", december(4), december(3), 3, 29 * 24)],
    "endpoint_health": [
        *(
            ("posts", date(2025, 12, n), 1, 0, 0, n, n, len(EXTRACTS[n - 1][1]))
            for n in (1, 2, 3)
        ),
        ("posts", date(2025, 12, 4), 3, 1, 1, 5, 6, 8 + 2),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    statistics = [
        {"page_id": page_id, "id": post_id, "count": count, "uri": uri}
        | {"date": day and datetime(day.year, day.month, day.day)}
        for page_id, (post_id, day, count, uri) in enumerate(VIEWS)
    ]
    # The three failed fetches fall on the same day.
    fetches = (
        {
            "fetch_id": fetch_id,
            "site": "s",
            "url": "h/posts_x/",
            "status": status,
            "body": body,
        }
        | {"fetched_at": december(min(fetch_id, 4)), "elapsed_ms": fetch_id}
        for fetch_id, (status, body) in enumerate(EXTRACTS, 1)
    )
    tables_dir = tmp_path_factory.mktemp("reports")
    tables_with_duplicates = {"posts": POSTS * 2, "statistics_pages": statistics * 2}
    return write_tables(tables_dir, api_fetches=fetches, **tables_with_duplicates)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(get_all_queries()[name](spark, data_dir).collect(), EXPECTED[name])

"""Explicit input schemas for streaming reads, JSON parsing and tables that do not exist yet."""

from collections.abc import Mapping

POST_FIELDS = {
    "id": "bigint",
    "post_date": "string",
    "post_date_gmt": "string",
    "post_title": "string",
    "post_excerpt": "string",
    "post_status": "string",
    "comment_status": "string",
    "ping_status": "string",
    "post_name": "string",
    "to_ping": "string",
    "pinged": "string",
    "post_modified": "string",
    "post_modified_gmt": "string",
    "post_content_filtered": "string",
    "post_parent": "bigint",
    "guid": "string",
    "menu_order": "bigint",
    "post_type": "string",
    "post_mime_type": "string",
    "comment_count": "bigint",
}

STATISTICS_FIELDS = {
    "page_id": "bigint",
    "uri": "string",
    "type": "string",
    "date": "timestamp_ntz",
    "count": "bigint",
    "id": "bigint",
}

BLOG_FIELDS = {
    "posts": POST_FIELDS,
    "statistics_pages": STATISTICS_FIELDS,
    "terms": {
        "term_id": "bigint",
        "name": "string",
        "slug": "string",
        "term_group": "bigint",
    },
    "term_taxonomy": {
        "term_taxonomy_id": "bigint",
        "term_id": "bigint",
        "taxonomy": "string",
        "description": "string",
        "parent": "bigint",
    },
    "term_relationship": {
        "object_id": "bigint",
        "term_taxonomy_id": "bigint",
        "term_order": "bigint",
    },
}

# The API returns the same fields, except that the posts primary key name is uppercase.
API_POST_KEY = "ID"
API_FIELDS = {
    **BLOG_FIELDS,
    "posts": {
        API_POST_KEY if name == "id" else name: dtype
        for name, dtype in POST_FIELDS.items()
    },
}


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in fields.items())


TABLE_SCHEMAS = {
    **{name: to_ddl(fields) for name, fields in BLOG_FIELDS.items()},
    "statistics_updates": f"update_id bigint, {to_ddl(STATISTICS_FIELDS)}, extracted_at timestamp_ntz",
    "extract_runs": "run_id bigint, site string, started_at timestamp_ntz, endpoints string",
    "api_fetches": (
        "fetch_id bigint, run_id bigint, site string, url string, fetched_at timestamp_ntz, "
        "status int, elapsed_ms bigint, body string"
    ),
    "raw_objects": "path string, modified_at timestamp_ntz, content string",
    "object_events": (
        "event_id bigint, event_time timestamp_ntz, detail_type string, detail struct<"
        "bucket: struct<name: string>, object: struct<key: string, size: bigint>, "
        "requester: string>"
    ),
    "object_contents": "content_id bigint, bucket string, key string, content binary",
    "vehicle_responses": (
        "response_id bigint, registration string, received_at timestamp_ntz, payload string"
    ),
}

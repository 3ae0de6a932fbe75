"""SQL expressions and CTEs shared by the DuckDB query definitions."""


def extract_dataset_from_url(url: str) -> str:
    """Return SQL that extracts the dataset name from an endpoint URL."""
    return f"regexp_replace(coalesce(string_split({url}, '/')[-2], ''), '_[^_]*$', '')"


def parse_strict_timestamp(
    text: str, pattern: str = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
) -> str:
    """Return SQL that parses text fully matching ``pattern`` as a timestamp (null if invalid)."""
    is_valid = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMP) END"


def extract_date_parts(timestamp: str, prefix: str) -> str:
    """Return SQL that extracts year, month and day columns from a timestamp."""
    return ", ".join(
        f"{part}({timestamp}) AS {prefix}_{part}" for part in ("year", "month", "day")
    )


def parse_json_value(text: str) -> str:
    """Return SQL that parses text as JSON (null if invalid)."""
    return f"CASE WHEN json_valid({text}) THEN json({text}) END"


def parse_json_records(text: str) -> str:
    """Return SQL that parses a JSON array of objects into a list (null for any other input)."""
    items = f"json_extract({parse_json_value(text)}, '$[*]')"
    non_objects = (
        f"list_filter({items}, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')"
    )
    return f"CASE WHEN json_type({parse_json_value(text)}) = 'ARRAY' AND {non_objects} = [] THEN {items} END"


def extract_json_string(record: str, field: str) -> str:
    """Return SQL that extracts a JSON string field (null for any other type)."""
    return f"if(json_type({record}, '$.{field}') = 'VARCHAR', {record} ->> '$.{field}', NULL)"


def extract_json_integer(
    record: str, field: str, string_pattern: str = r"-?\d+"
) -> str:
    """Return SQL that extracts a JSON field as a 64-bit integer (null if invalid or out of range).

    The field must be a JSON integer or a string matching ``string_pattern``.
    """
    text = f"({record} ->> '$.{field}')"
    pattern = rf"if(json_type({record}, '$.{field}') = 'VARCHAR', '{string_pattern}', '-?\d+')"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS BIGINT) END"


def extract_statistics_fields(record: str) -> str:
    """Return SQL that extracts the six typed columns of a page statistics record."""
    date = parse_strict_timestamp(f"({record} ->> 'date')", r"\d{4}-\d\d-\d\d")
    return f"""
        {extract_json_integer(record, "page_id")} AS page_id, {extract_json_string(record, "uri")} AS uri,
        {extract_json_string(record, "type")} AS type, {date} AS date,
        {extract_json_integer(record, "count")} AS count, {extract_json_integer(record, "id")} AS id"""


def gold_rows(
    posts_table: str = "posts", statistics_table: str = "statistics_pages"
) -> str:
    """Return a query that joins the bronze posts and statistics tables into gold rows."""
    published_at = parse_strict_timestamp("p.post_date")
    return f"""
        SELECT p.id AS post_id, post_title, post_status, post_parent, post_type,
               {published_at} AS post_date, {extract_date_parts(published_at, "post_date")},
               page_id AS statistics_id, s.date AS statistics_date, s.count AS statistics_count,
               {extract_date_parts("s.date", "statistics_date")}
        FROM {posts_table} p JOIN {statistics_table} s ON p.id = s.id
        WHERE starts_with(post_type, 'post')"""


SILVER_POSTS = f"""silver_posts AS (
    SELECT id, post_date, post_title, post_status, post_modified, post_parent, post_type,
           {parse_strict_timestamp("post_date")} AS post_date_todate,
           {extract_date_parts("post_date_todate", "post_date")},
           {parse_strict_timestamp("post_modified")} AS post_modified_todate,
           {extract_date_parts("post_modified_todate", "post_modified")}
    FROM posts)"""

SILVER_STATISTICS = f"""silver_statistics_pages AS (
    SELECT *, date AS date_todate, {extract_date_parts("date", "date")} FROM statistics_pages)"""

LATEST_UPDATES = """winning_updates AS (
    SELECT * FROM statistics_updates
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY extracted_at DESC, update_id DESC) = 1)"""

CLASSIFIED_FETCHES = f"""judged_fetches AS (
    SELECT *, {extract_dataset_from_url("url")} AS dataset,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'bad_status'
                WHEN document IS NULL THEN 'bad_json'
                WHEN document IN ('[]', '{{}}', 'null', 'false', '""')
                     OR TRY_CAST(document AS DOUBLE) = 0 THEN 'empty' END AS problem
    FROM (SELECT *, ({parse_json_value("body")})::VARCHAR AS document FROM api_fetches))"""

ENTRIES = f"""entries AS (
    SELECT *, {extract_dataset_from_url("url")} AS dataset
    FROM (SELECT run_id, site, started_at, unnest(string_split(endpoints, ',')) AS url,
                 generate_subscripts(string_split(endpoints, ','), 1)::INT AS position
          FROM extract_runs WHERE replace(endpoints, ',', '') <> ''))"""

RAW_OUTCOMES = f"""{CLASSIFIED_FETCHES}, {ENTRIES},
last_calls AS (
    SELECT * FROM judged_fetches
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetch_id DESC) = 1),
judged_entries AS (
    SELECT e.*, c.body,
           CASE WHEN regexp_full_match(e.dataset, '[[:space:]]*') THEN 'no_name'
                WHEN c.fetch_id IS NULL THEN 'no_response' ELSE c.problem END AS reason
    FROM entries e LEFT JOIN last_calls c USING (run_id, url)),
raw_outcomes AS (
    SELECT *, reason IS NULL AS ok,
           reason IS NULL AND row_number() OVER (
               PARTITION BY site, dataset, reason IS NULL
               ORDER BY started_at DESC, run_id DESC, position DESC) = 1 AS landed
    FROM judged_entries)"""

RAW_DOCUMENTS = rf"""raw_documents AS (
    SELECT *, regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') AS dataset,
           {parse_json_records("content")} AS records,
           len(list_distinct(flatten(list_transform(records, lambda r: json_keys(r))))) AS fields,
           CASE WHEN dataset = '' THEN 'no_name' WHEN records IS NULL THEN 'unreadable'
                WHEN fields = 0 THEN 'empty' END AS reason
    FROM raw_objects WHERE starts_with(path, 'blog_api/') AND ends_with(path, 'json'))"""

SNAPSHOTS = f"""snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY site, dataset ORDER BY fetched_at, fetch_id) AS turn
    FROM (SELECT fetch_id, site, fetched_at, {extract_dataset_from_url("url")} AS dataset,
                 {parse_json_records("body")} AS records
          FROM api_fetches WHERE status = 200)
    WHERE len(records) > 0)"""

UPLOADS = r"""checked_events AS (
    SELECT event_id, event_time, detail_type, detail.bucket.name AS bucket,
           detail.object.key AS object_key, detail.object.size AS size_bytes,
           detail.requester AS requester,
           string_split(object_key, '/')[-1] AS basename,
           lower(string_split(basename, '.')[-1]) AS extension,
           coalesce(extension = 'txt', false) AS suffix_ok,
           coalesce(contains(basename, 'iTunes'), false) AS token_ok,
           coalesce(regexp_matches(basename, '\d{4}-\d\d-\d\d'), false) AS date_ok,
           suffix_ok AND token_ok AND date_ok AS valid,
           CASE WHEN NOT suffix_ok THEN 'suffix' WHEN NOT token_ok THEN 'token'
                WHEN NOT date_ok THEN 'date' END AS failed_check
    FROM object_events),
uploads AS (SELECT DISTINCT * FROM checked_events WHERE detail_type = 'Object Created')"""

_DIGITS = r"\d+"

VEHICLES = f"""responses AS (
    SELECT DISTINCT *, {parse_json_value("payload")} AS document,
           json_type(document, '$.statusCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS has_number,
           CASE WHEN has_number THEN {extract_json_integer("document", "statusCode")} END AS status_code,
           CASE WHEN payload IS NULL THEN 'no_response'
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN (has_number AND TRY_CAST(document ->> 'statusCode' AS DOUBLE) = 200)
                     IS NOT TRUE THEN 'bad_status'
                WHEN registration IS NULL THEN 'no_key' END AS reason
    FROM vehicle_responses),
accepted AS (
    SELECT registration, response_id, received_at,
           {extract_json_string("document", "body.make")} AS make,
           {extract_json_integer("document", "body.yearOfManufacture", _DIGITS)} AS year_of_manufacture,
           {extract_json_integer("document", "body.engineCapacity", _DIGITS)} AS engine_capacity,
           {extract_json_integer("document", "body.co2Emissions", _DIGITS)} AS co2_emissions,
           {extract_json_string("document", "body.fuelType")} AS fuel_type,
           CASE WHEN json_type(document, '$.body.markedForExport') = 'BOOLEAN'
                THEN (document ->> '$.body.markedForExport') = 'true' END AS marked_for_export,
           {extract_json_string("document", "body.colour")} AS colour
    FROM responses WHERE reason IS NULL),
vehicles AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY registration ORDER BY received_at DESC, response_id DESC) = 1)"""

BLOG_POSTS = """blog_posts AS (
    SELECT DISTINCT id AS post_id, * EXCLUDE (id)
    FROM posts WHERE starts_with(post_type, 'post'))"""

VIEW_ROWS = f"""{BLOG_POSTS},
view_rows AS (
    SELECT DISTINCT page_id, id AS post_id, date, count, date::DATE AS day,
           date_trunc('month', date)::DATE AS month
    FROM statistics_pages
    WHERE date IS NOT NULL AND count IS NOT NULL AND id IN (SELECT post_id FROM blog_posts)),
daily AS (SELECT post_id, day, sum(count)::BIGINT AS views FROM view_rows GROUP BY ALL)"""

"""Tests for column expressions on hand-picked values. The malformed JSON is synthetic."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnflow.functions import documents, items, paths, text, times, values
from tarnflow.functions.object_keys import KeyPolicy, file_date
from tarnflow.plans.uploads import LIBRARY_EXPORT_POLICY
from tarnflow.session import create_local_dataframe
from tests.odd_tables import DST_GAP_TIMESTAMP, EDGE_CASE_DOCUMENTS

DEEPLY_NESTED_JSON = "[" * 20_000 + "]" * 20_000
LONG_NAME = "n" * 60_000


def check(spark, function, cases, data_type="string"):
    """Assert that ``function`` maps each key of ``cases`` to its value."""
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(F.col("value"))).collect()) == cases


def parse_field_value(value):
    """Embed JSON text as a record's field value and return the parsed field."""
    return documents.parse_records(F.format_string('[{"v": %s}]', value))[0]["v"]


def test_dataset_name_from_url(spark):
    cases = {
        "https://example.org/api/statistics_pages_x1/": "statistics_pages",
        "https://example.org/api_v1/posts_x1": "api",
        "https://example.org/api/posts/": "posts",
        "posts_x1": "",
        "h/_x/": "",
        "h/a_b\n/": "a",
    }
    check(spark, paths.dataset_name_from_url, cases)


def test_dataset_name_from_path(spark):
    cases = {
        "r/terms.v2.json": "terms.v2",
        "r.x/terms": "terms",
        "r/.json": "",
        None: None,
    }
    check(spark, paths.dataset_name_from_path, cases)


def test_uri_parameter_returns_first_match_in_query_string(spark):
    cases = {
        "/?s=a&s=b": "a",
        "/?s=&s=b": None,
        "/&s=a": None,
        "/?xs=a": None,
        "/?x&s=a?b": "a?b",
    }
    check(spark, lambda uri: paths.uri_parameter(uri, "s"), cases)


def test_ampersands_are_restored_in_one_pass(spark):
    cases = {
        "A &amp; B &amp; C": "A & B & C",
        "&amp;amp; &lt; &AMP;": "&amp; &lt; &AMP;",
    }
    check(spark, text.restore_ampersands, cases)


@pytest.mark.parametrize("pattern", ["post", "p.st|xyz"])
def test_is_prefix_match(spark, pattern):
    cases = {
        "post_series": True,
        "repost": False,
        "Post": False,
        "axyz": False,
        None: None,
    }
    check(spark, lambda value: text.is_prefix_match(value, pattern), cases)


def test_format_message_renders_nulls_as_empty_strings(spark):
    check(
        spark,
        lambda n: text.format_message("A {n} car", n=n),
        {7: "A 7 car", None: "A  car"},
        "int",
    )


def test_key_policy_reports_first_failed_check(spark):
    cases = {
        "in/iTunes-2025-02-01.TXT": None,
        "in/iTunes-9999-99-99.txt": None,
        "in/iTunes-2025-02-01.txt.gz": "suffix",
        "in/iTunes-2025-02-01.txt/": "suffix",
        "in/other.csv": "suffix",
        None: "suffix",
        "iTunes/itunes-2025-02-01.txt": "token",
        "txt": "token",
        "2025-02-01/iTunes-2025-2-1.txt": "date",
    }
    check(spark, LIBRARY_EXPORT_POLICY.failed_check, cases)
    check(
        spark,
        KeyPolicy("CSV", "sales").is_valid,
        {"sales-2025-01-01.csv": True, None: False},
    )


def test_file_date_parses_first_match_or_returns_null(spark):
    cases = {
        "2020-01-01/x12025-03-011": date(2025, 3, 1),
        "2025-02-30-2025-03-20": None,
        "x": None,
    }
    check(spark, file_date, cases)


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        str(DST_GAP_TIMESTAMP): DST_GAP_TIMESTAMP,
    }
    invalid = [
        None,
        "",
        "0000-00-00 00:00:00",
        "2023-02-29 00:00:00",
        "2024",
        "2024-01-01 00:00:00\n",
    ]
    check(spark, times.parse_timestamp, cases | dict.fromkeys(invalid))


def test_strict_parsing_raises_on_invalid_text_but_allows_blanks(spark):
    def parse_strict(value):
        return times.parse_timestamp(value, strict=True)

    check(
        spark,
        parse_strict,
        {None: None, "": None, str(DST_GAP_TIMESTAMP): DST_GAP_TIMESTAMP},
    )
    with pytest.raises(PySparkException, match="Unparsable time text: soon"):
        check(spark, parse_strict, {"soon": None})


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = DST_GAP_TIMESTAMP.replace(microsecond=12_999)
    iso_cases = {
        timestamp: "2025-03-09T02:30:00.012Z",
        DST_GAP_TIMESTAMP: "2025-03-09T02:30:00.000Z",
    }
    check(spark, times.iso_millis, iso_cases, "timestamp_ntz")
    check(
        spark, times.hour_start, {timestamp: datetime(2025, 3, 9, 2)}, "timestamp_ntz"
    )


def test_time_bucket_rounds_down_before_and_after_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1, 1): 1,
    }
    check(
        spark, lambda time: times.time_bucket(time, times.HOUR), cases, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (
            values.as_string,
            {'"7"': "7", '"-07"': "-07", '" 7"': " 7", '"true"': "true"},
        ),
        (values.as_integer, {"7": 7, "-7": -7, '"7"': 7, '"-07"': -7}),
        (values.as_integer_or_digits, {"7": 7, "-7": -7, '"7"': 7}),
        (values.as_boolean, {"true": True}),
        (
            values.as_double,
            {
                "7": 7,
                "-7": -7,
                '"7"': 7,
                '"-07"': -7,
                "7.0": 7,
                "7e0": 7,
                str(2**63): 2.0**63,
            },
        ),
    ],
)
def test_value_readers_return_null_for_unsupported_values(spark, reader, accepted):
    samples = [
        "7",
        "-7",
        '"7"',
        '"-07"',
        '" 7"',
        "7.0",
        "7e0",
        "true",
        '"true"',
        "null",
        "[7]",
    ]
    cases = dict.fromkeys([*samples, str(2**63)]) | accepted
    check(spark, lambda value: reader(parse_field_value(value)), cases)


def test_typed_items_omit_nulls(spark):
    def build_item(value):
        return items.to_typed_item_json(
            {"n": (value, "bigint"), "big": (value > 5, "boolean")}
        )

    check(
        spark,
        build_item,
        {3: '{"n":{"N":"3"},"big":{"BOOL":false}}', None: "{}"},
        "bigint",
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    def parse_fields(value):
        parsed = documents.parse_object(value, ["a"], m=["b", "c"])
        return F.array(
            *map(values.as_integer, (parsed["a"], parsed["m"]["b"], parsed["m"]["c"]))
        )

    cases = {
        '{"a": 1, "m": {"b": 2, "b": 3}}': [1, 3, None],
        '{"a": 1, "m": {"b": {"k": 1, "k": 2}, "c": 5}}': [1, None, 5],
        f'{{"a": {DEEPLY_NESTED_JSON}, "m": {{"b": {DEEPLY_NESTED_JSON}, "{LONG_NAME}": 1, "c": 5}}}}': [
            None,
            None,
            5,
        ],
        '{"m": [2], "a": 1}': [1, None, None],
        '{"m": "{\\"b\\": 2}", "a": 1}': [1, None, None],
        '{"m": {"b": 2 x}, "a": 1}': [None, None, None],
    }
    check(spark, parse_fields, cases)


def test_parsed_values_preserve_source_text(spark):
    literals = [
        "1.50",
        "1e3",
        "1e999",
        "-0",
        "9" * 2000,
        "false",
        '{"k":1.0,"k":"\\"] "}',
        DEEPLY_NESTED_JSON,
    ]
    cases = {text: text for text in literals} | {
        '"/a\\u00e9\\"": ': None,
        '"\\"/"': '"/',
    }
    check(
        spark,
        lambda value: values.as_text(parse_field_value(value)),
        cases | {"[ 1,\n 2 ]": "[1,2]"},
    )


def test_field_names_of_any_length_are_preserved(spark):
    document = f'[{{"": 0, "{LONG_NAME}": 1, "b": {{"{LONG_NAME}": "{LONG_NAME}"}}}}]'
    cases = {document: ["", LONG_NAME, "b"]}
    check(spark, lambda value: F.map_keys(documents.parse_records(value)[0]), cases)


def test_duplicate_field_uses_last_value(spark):
    def parse_field(value):
        return values.as_text(documents.parse_records(value)[0]["a"])

    check(
        spark, parse_field, {'[{"a": 1, "b": 2, "a": 3}]': "3", '[{"a": 3.0}]': "3.0"}
    )


def validate_with_python(document):
    try:
        value = json.loads(document)
    except (TypeError, ValueError):
        return False, False, None
    is_object_array = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return True, not value, len(value) if is_object_array else None


JSON_FRAGMENTS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    '"a"',
    '"',
    "0",
    "1",
    "null",
    " ",
    '{"a":1}',
    "[{}]",
    "'",
]
# Templates that insert the fragments at different positions in a document.
JSON_TEMPLATES = ["%s", '[{"a":%s}]', '[{"a":[%s]}]', '[{"a":{%s}},{}]', '[{"a":[]%s']


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join), min_size=100
    )
)
def test_document_validation_matches_python_json(spark, texts):
    def validate_with_spark(value):
        size = F.array_size(documents.parse_records(value))
        return F.struct(
            documents.is_valid_json(value), documents.is_empty_document(value), size
        )

    generated_docs = [template % text for template in JSON_TEMPLATES for text in texts]
    cases = {
        text: validate_with_python(text)
        for text in [*generated_docs, *EDGE_CASE_DOCUMENTS]
    }
    cases[f'[{{"a": {DEEPLY_NESTED_JSON}, "{LONG_NAME}": 1}}]'] = True, False, 1
    check(spark, validate_with_spark, cases)

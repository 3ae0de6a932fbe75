"""Strict, lossless parsing of JSON documents in a string column.

Spark's JSON functions accept single quotes, return partial results for malformed documents, and
ignore trailing content. Here a document must be exactly one well-formed JSON value, of any size
and depth. Field values are returned as strings with a type marker, to be cast by
:mod:`tarnflow.functions.values`. Numbers keep their original formatting, and nested values keep
all their keys, including duplicates.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions import json_text
from tarnflow.functions.json_text import LONG_NAME, WHITESPACE, let
from tarnflow.functions.text import is_full_match
from tarnflow.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

_ZERO_PATTERN = r"-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?"
_EMPTY_VALUE_PATTERN = (
    rf'\[{WHITESPACE}\]|\{{{WHITESPACE}\}}|null|false|""|{_ZERO_PATTERN}'
)


def _string_struct_ddl(fields: Iterable[str]) -> str:
    return f"struct<{to_ddl(dict.fromkeys(fields, 'string'))}>"


def _concat_literals(*parts: Column | str) -> Column:
    return F.concat(*map(F.lit, parts))


def _null_padding_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit("null")) + 1


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the marked text in an ``items`` array, padded with more nulls than the text contains.

    The padding parses back exactly only if the text is one complete value. Nested values are
    appended in a separate field, which the parser validates while skipping it.
    """

    def mark_part(part: Column, index: Column) -> Column:
        nested = json_text.mark_nested_value(part)
        return F.when(index % 2 == 0, json_text.mark_scalars(part)).otherwise(nested)

    def build_envelope(parts: Column) -> Column:
        item = F.array_join(F.transform(parts, mark_part), "")
        null_padding = F.repeat(F.lit(",null"), _null_padding_count(text))
        nested = F.array_join(F.filter(parts, lambda _, index: index % 2 == 1), ",")
        return _concat_literals(
            '{"items":[', item, null_padding, '],"nested":[', nested, "]}"
        )

    return let(
        let(json_text.split_at_nested_values(text), build_envelope),
        json_text.move_long_names,
    )


def _parse_envelope(text: Column, envelope: Column, data_type: str) -> Column:
    """Parse the wrapped ``text`` as ``data_type``; return null if invalid or with trailing data."""

    def unwrap_if_valid(result: Column) -> Column:
        items = result["items"]
        is_valid = (
            result["_malformed"].isNull()
            & (F.array_size(items) == _null_padding_count(text) + 1)
            & F.forall(F.slice(items, 2, F.array_size(items)), F.isnull)
        )
        return F.when(is_valid, F.get(items, 0))

    schema = f"items array<{data_type}>, _malformed string"
    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid)


def is_empty_document(text: Column) -> Column:
    """Check if the text is ``[]``, ``{}``, ``null``, ``0``, ``false`` or ``""``. Never null."""
    return F.coalesce(
        is_full_match(text, f"{WHITESPACE}(?:{_EMPTY_VALUE_PATTERN}){WHITESPACE}"),
        F.lit(False),
    )


def is_valid_json(text: Column) -> Column:
    """Check if the text is exactly one well-formed JSON value. Never null."""
    # Only a single value is valid both as a field value and inside an array. The parser skips both
    # copies and reaches the checksum only if they are well-formed. Input cannot forge its own hash.
    checksum = F.xxhash64(text)
    envelope = _concat_literals(
        '{"a":', text, ',"b":[', text, '],"seal":', checksum.cast("string"), "}"
    )
    schema = "seal long, _malformed string"
    parsed = F.from_json(
        let(envelope, json_text.move_long_names), schema, _STRICT_JSON_OPTIONS
    )
    return let(
        parsed,
        lambda result: result["seal"].eqNullSafe(checksum)
        & result["_malformed"].isNull(),
    )


def parse_object(
    text: Column, fields: Iterable[str], **nested_fields: Iterable[str]
) -> Column:
    """Parse the given fields of a JSON object into a struct; return null for any other input.

    ``nested_fields`` maps nested object names to their fields. If any of them is not an object,
    all of them are null.
    """
    flat_types = dict.fromkeys(fields, "string")
    nested_types = {
        name: _string_struct_ddl(subfields) for name, subfields in nested_fields.items()
    }

    def parse(envelope: Column) -> Column:
        parsed = _parse_envelope(
            text, envelope, f"struct<{to_ddl(flat_types | nested_types)}>"
        )
        if not nested_types:
            return parsed
        # Only the few documents that do not match the expected schema are parsed a second time.
        null_fields = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in nested_types.items()
        ]

        def add_null_fields(record: Column) -> Column:
            return F.when(
                record.isNotNull(),
                F.struct(*(record[n].alias(n) for n in flat_types), *null_fields),
            )

        return F.coalesce(
            parsed,
            let(
                _parse_envelope(text, envelope, _string_struct_ddl(flat_types)),
                add_null_fields,
            ),
        )

    return let(_wrap_in_envelope(text), parse)


def parse_records(text: Column, fields: Iterable[str] | None = None) -> Column:
    """Parse a JSON array of objects into records; return null for any other input.

    Each record is a struct of ``fields``, or a map of all fields if ``fields`` is None. In both
    cases names are case-sensitive, and duplicate keys take the last value.
    """
    record_type = (
        "map<string, string>" if fields is None else _string_struct_ddl(fields)
    )

    def validate_records(records: Column) -> Column:
        normalized = (
            F.transform(records, _deduplicate_fields) if fields is None else records
        )
        return F.when(F.forall(records, F.isnotnull), normalized)

    return let(
        _parse_envelope(text, _wrap_in_envelope(text), f"array<{record_type}>"),
        validate_records,
    )


def field_names(records: Column) -> Column:
    """Return the distinct field names in an array of map records."""
    return F.array_distinct(F.flatten(F.transform(records, F.map_keys)))


def _deduplicate_fields(record: Column) -> Column:
    """Restore long field names in a map record and keep the last value for each name."""
    names = F.map_keys(record)
    values = F.map_values(record)

    def restore_name(name: Column, index: Column) -> Column:
        prev_value = F.get(values, index - 1)
        restored = F.when(
            prev_value.startswith(LONG_NAME), F.substr(prev_value, F.lit(2))
        ).otherwise(name)
        return F.when(F.get(values, index).startswith(LONG_NAME), None).otherwise(
            restored
        )

    def keep_last_per_key(keys: Column) -> Column:
        def is_last(_: Column, index: Column) -> Column:
            return (
                F.array_position(F.slice(keys, index + 2, F.size(keys)), keys[index])
                == 0
            )

        return F.map_from_entries(F.filter(F.arrays_zip(keys, values), is_last))

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(
        has_duplicates, let(F.transform(names, restore_name), keep_last_per_key)
    ).otherwise(record)

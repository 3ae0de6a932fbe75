"""Type conversion for JSON field values, encoded as strings prefixed with a quoted/unquoted marker.

A plain cast would coerce ``true`` to 1, 1.5 to 1 and 7 to ``"7"``. Each converter here accepts only
its documented formats and returns null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.json_text import BARE, QUOTED
from tarnflow.functions.text import is_full_match
from tarnflow.functions.times import DATE_PATTERN, parse_timestamp

_ANY_MARKER = f"(?:{QUOTED}|{BARE})"
_INTEGER_PATTERN = "-?[0-9]+"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def as_text(value: Column) -> Column:
    """Return any non-null value as text: strings decoded, and all other types verbatim."""
    return F.substr(value, F.instr(value, BARE) + 1)


def _cast_if_matches(value: Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(value, pattern), as_text(value).try_cast(data_type))


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string unchanged."""
    return F.when(value.startswith(QUOTED), as_text(value))


def as_unquoted_integer(value: Column) -> Column:
    """Parse an unquoted JSON integer that fits in 64 bits."""
    return _cast_if_matches(value, BARE + _INTEGER_PATTERN, "bigint")


def as_unquoted_number(value: Column) -> Column:
    """Parse an unquoted JSON number as a double."""
    return _cast_if_matches(value, BARE + _NUMBER_PATTERN, "double")


def as_integer(value: Column) -> Column:
    """Parse a JSON integer, or quoted ASCII digits with an optional ``-``, as a 64-bit integer."""
    return _cast_if_matches(value, _ANY_MARKER + _INTEGER_PATTERN, "bigint")


def as_integer_or_digits(value: Column) -> Column:
    """Like :func:`as_integer`, but quoted values must be unsigned."""
    return _cast_if_matches(value, f"{BARE}{_INTEGER_PATTERN}|{QUOTED}[0-9]+", "bigint")


def as_double(value: Column) -> Column:
    """Parse a JSON number, or quoted digits with an optional ``-``, fraction and exponent."""
    return _cast_if_matches(value, _ANY_MARKER + _NUMBER_PATTERN, "double")


def as_boolean(value: Column) -> Column:
    """Parse an unquoted ``true`` or ``false``."""
    return F.when(value == f"{BARE}true", True).when(value == f"{BARE}false", False)


def as_midnight(value: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date as a timestamp at the start of that day."""
    return parse_timestamp(as_text(value), DATE_PATTERN)


_CONVERTERS = {
    "string": as_string,
    "bigint": as_integer,
    "double": as_double,
    "boolean": as_boolean,
    "timestamp_ntz": as_midnight,
}


def as_declared_type(value: Column, data_type: str) -> Column:
    """Convert a value to its declared data type."""
    return _CONVERTERS[data_type](value)

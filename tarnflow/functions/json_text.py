"""Preprocess JSON text so that Spark can parse it losslessly.

When reading a field as a string, the parser loses whether it was quoted, reformats numbers, and
fails on nesting deeper than 1,000 levels or field names longer than 50,000 characters. Each rewrite
here replaces whole tokens with other tokens, so malformed input stays malformed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker prefixes on parsed values: strings, non-strings, and placeholders for long field names.
QUOTED, BARE, LONG_NAME = '"/', "/", "?"

WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_SHORT_STRING = r'"[^"\\]{0,20000}+"|"(?:[^"\\]|\\.){0,20000}+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"

# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_SCALAR_VALUE = rf'\G((?:[^":]++|{_STRING}|:(?={WHITESPACE}[\[{{n]))*+:){WHITESPACE}(?:(")({_STRING_BODY})"|({_SCALAR}))'
_NEXT_LONG_NAME = (
    rf'\G((?:[^"]++|{_SHORT_STRING}|{_STRING}(?!{WHITESPACE}:))*+)"({_STRING_BODY})"'
)
_BRACKET_OR_RUN = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++|.+'


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def mark_scalars(text: Column) -> Column:
    """Rewrite each string, number or boolean field value as a string with a marker prefix."""
    # The backslash escapes the quote if there was one, and otherwise the slash.
    return F.regexp_replace(text, _NEXT_SCALAR_VALUE, r'$1"\\$2/$3$4"')


def move_long_names(text: Column) -> Column:
    """Move each overlong field name into the value of a new preceding field. Both get empty keys."""
    rewritten = F.regexp_replace(text, _NEXT_LONG_NAME, f'$1"":"{LONG_NAME}$2",""')
    return F.when(F.octet_length(text) > 50_000, rewritten).otherwise(text)


def _nested_value_boundaries(tokens: Column) -> Column:
    """Return the token offsets where depth-3 containers start and end, plus 0 and the length."""
    indexed = F.transform(
        tokens, lambda token, pos: F.struct(token.alias("token"), pos.alias("at"))
    )
    brackets = F.filter(indexed, lambda x: x["token"].isin(*"[]{}"))

    def find_boundaries(indexed_brackets: Column) -> Column:
        # The depth after a bracket follows from its index n among all brackets and its index k
        # among the opening (or closing) brackets.
        def find_positions(bracket_chars: str, balance: int) -> Column:
            matching = F.filter(
                indexed_brackets, lambda x: x["token"].isin(*bracket_chars)
            )
            return F.filter(matching, lambda x, k: 2 * k + 1 - x["n"] == balance)["at"]

        after_closing = F.transform(find_positions("]}", -2), lambda pos: pos + 1)
        outer_bounds = F.array(F.lit(0), F.size(tokens))
        return F.sort_array(
            F.concat(outer_bounds, find_positions("[{", 3), after_closing)
        )

    return let(F.transform(brackets, lambda x, n: x.withField("n", n)), find_boundaries)


def split_at_nested_values(text: Column) -> Column:
    """Split the text so that each odd-indexed part is an array or object at depth 3."""

    def split_tokens(tokens: Column) -> Column:
        def join_tokens(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(tokens, start + 1, end - start), "")

        def split_at_boundaries(boundaries: Column) -> Column:
            count = F.size(boundaries) - 1
            return F.zip_with(
                F.slice(boundaries, 1, count),
                F.slice(boundaries, 2, count),
                join_tokens,
            )

        return let(_nested_value_boundaries(tokens), split_at_boundaries)

    may_be_nested = text.rlike(rf":{WHITESPACE}[\[{{]") & text.rlike(
        r"\A(?:[^\[{]*+[\[{]){3}"
    )
    parts = let(F.regexp_extract_all(text, F.lit(_BRACKET_OR_RUN), 0), split_tokens)
    return F.when(may_be_nested, parts).otherwise(F.array(text))


def mark_nested_value(text: Column) -> Column:
    """Minify an array or object and encode it as a JSON string with a marker prefix."""
    minified = F.regexp_replace(text, rf"({_STRING})|[ \t\r\n]+", "$1")
    return F.concat(
        F.lit(f'"{BARE}'), F.regexp_replace(minified, r'["\\]', r"\\$0"), F.lit('"')
    )

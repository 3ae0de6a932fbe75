"""Column expressions for strings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_METACHARACTERS = frozenset(r"\.^$*+?{}[]|()")


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether a regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_prefix_match(text: Column, pattern: str) -> Column:
    """Return whether a regex matches at the start of the string.

    Literal patterns use ``startswith``, which Spark can push down to the Parquet reader.
    """
    if _REGEX_METACHARACTERS.isdisjoint(pattern):
        return text.startswith(pattern)
    return text.rlike(rf"\A(?:{pattern})")


def restore_ampersands(text: Column) -> Column:
    """Replace every ``&amp;`` with ``&`` in a single pass. Other entities are left unchanged."""
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_message(template: str, **values: Column) -> Column:
    """Fill the ``{name}`` placeholders in a template. Nulls are rendered as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat_ws("", *parts)

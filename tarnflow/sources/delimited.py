"""Parsing of TSV file contents stored in a column, where each file has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.text import is_full_match
from tarnflow.operators.columns import with_column_evaluated_once

_FIRST_LINE_PATTERN = r"\A[^\r\n]*"
_LINE_BREAK_PATTERN = r"\r\n?|\n"

# Hex-encoded, well-formed UTF-16: a byte-order mark, then single code units and surrogate pairs.
_UTF16_LE_PATTERN = "FFFE(?:..(?:[^D].|D[0-7])|..D[89AB]..D[C-F])*+"
_UTF16_BE_PATTERN = "FEFF(?:(?:[^D].|D[0-7])..|D[89AB]..D[C-F]..)*+"


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-16 if they have a UTF-16 BOM, else as UTF-8. Return null if invalid."""
    utf8 = F.regexp_replace(
        F.try_validate_utf8(content.cast("string")), "\\A\ufeff", ""
    )
    is_utf16 = is_full_match(F.hex(content), f"{_UTF16_LE_PATTERN}|{_UTF16_BE_PATTERN}")
    return F.coalesce(utf8, F.when(is_utf16, F.decode(content, "UTF-16")))


def parse_header(text: Column) -> Column:
    """Split the first line on tabs into an array of column names."""
    return F.split(F.regexp_extract(text, _FIRST_LINE_PATTERN, 0), "\t")


def split_rows(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per data line, with a ``position`` and a ``fields`` map.

    ``position`` is the 1-based line number after the header, and ``fields`` maps header names to
    values. Values with a missing or duplicate header name use the key ``#<column number>``.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]
    header_df = with_column_evaluated_once(df, "_names", parse_header(F.col(text_col)))
    unique_header_df = with_column_evaluated_once(
        header_df, "_names", F.transform("_names", _unique_column_name)
    )
    exploded_lines = F.posexplode(F.split(text_col, _LINE_BREAK_PATTERN)).alias(
        "_index", "_line"
    )
    lines_df = unique_header_df.select(
        *passthrough_cols, "_names", exploded_lines
    ).where("_index > 0 AND _line != ''")

    names = F.col("_names")
    num_values = F.size("_values")
    padded_names = F.concat(
        names,
        F.transform(F.sequence(F.size(names) + 1, num_values), _positional_column_name),
    )
    keys = F.when(num_values > F.size(names), padded_names).otherwise(
        F.slice(names, 1, num_values)
    )
    return lines_df.withColumn("_values", F.split("_line", "\t")).select(
        *passthrough_cols,
        F.col("_index").alias("position"),
        F.map_from_arrays(keys, "_values").alias("fields"),
    )


def _positional_column_name(position: Column) -> Column:
    return F.concat(F.lit("#"), position)


def _unique_column_name(name: Column, index: Column) -> Column:
    is_valid_name = (F.array_position("_names", name) == index + 1) & name.rlike(
        r"\A[^#]"
    )
    return F.when(is_valid_name, name).otherwise(_positional_column_name(index + 1))

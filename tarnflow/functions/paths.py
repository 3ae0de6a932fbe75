"""Column expressions for URLs and object paths. Inputs are not trimmed or percent-decoded."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename(path: Column) -> Column:
    """Return the text after the last ``/``, or the whole path if there is none."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the lowercased extension, or the whole lowercased basename if it has no ``.``."""
    return F.lower(F.substring_index(basename(path), ".", -1))


def dataset_name_from_url(url: Column) -> Column:
    """The dataset that an endpoint serves: ``.../statistics_pages_x1/`` is ``statistics_pages``.

    That is the second-last ``/``-separated piece (empty without one), cut before its last ``_``.
    """
    segment = F.try_element_at(F.split(url, "/"), F.lit(-2))
    return F.coalesce(F.regexp_replace(segment, r"_[^_]*\z", ""), F.lit(""))


def dataset_name_from_path(path: Column) -> Column:
    """Extract an object's dataset name: its basename without the last extension."""
    return F.regexp_replace(basename(path), r"\.[^.]*\z", "")


def layer_path(layer: str, source: str, dataset: Column, file_format: str) -> Column:
    """Build a dataset's path in a layer: ``<layer>/<source>/<dataset>/<dataset>.<format>``."""
    prefix = F.lit(f"{layer}/{source}/")
    suffix = F.lit(f".{file_format}")
    return F.concat(prefix, dataset, F.lit("/"), dataset, suffix)


def uri_path(uri: Column) -> Column:
    """Return the text before the first ``?``, or the whole URI if there is none."""
    return F.substring_index(uri, "?", 1)


def uri_parameter(uri: Column, name: str) -> Column:
    """Return the first value of query parameter ``name``, or null if it is missing or empty."""
    value = F.regexp_extract(
        uri, rf"(?s)\A[^?]*+\?(?:.*?&)??{re.escape(name)}=([^&]*)", 1
    )
    return F.nullif(value, F.lit(""))

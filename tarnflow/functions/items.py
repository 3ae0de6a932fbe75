"""Type-tagged JSON items, the import format of key-value stores."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type tag for each column type. Numbers are serialized as strings.
TYPE_TAGS = {"string": "S", "int": "N", "bigint": "N", "double": "N", "boolean": "BOOL"}


def to_typed_item_json(attributes: Mapping[str, tuple[Column, str]]) -> Column:
    """Serialize ``{name: (column, type)}`` to JSON like ``{"make":{"S":"X"}}``, omitting nulls."""
    tagged = []
    for name, (value, data_type) in attributes.items():
        tag = TYPE_TAGS[data_type]
        serialized = value.cast("string") if tag == "N" else value
        tagged.append(
            F.when(value.isNotNull(), F.struct(serialized.alias(tag))).alias(name)
        )
    return F.to_json(F.struct(*tagged), {"ignoreNullFields": "true"})

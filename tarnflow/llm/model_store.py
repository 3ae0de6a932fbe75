"""Keeping a trained model or a built index, so that later applications can use it.

A model is a dataclass of plain values, numpy arrays, DataFrames and further such dataclasses. Each
DataFrame becomes a Parquet table of its own, written by the executors. Everything else is small and
goes into the table ``parameters``, as JSON or in numpy's format, so loading never runs stored code.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from typing import Any, TypeVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tarnflow.session import create_local_dataframe
from tarnflow.sources.publish import publish, repair, new_staging_path

Model = TypeVar("Model")

_PARAMETER_SCHEMA = "name string, value binary"


def _flatten_parameters(value: Any, name: str) -> Iterator[tuple[str, Any]]:
    """What a model consists of, under dotted names such as ``UrlModel.hasher.bits``."""
    if not is_dataclass(value):
        yield name, value
        return
    for field in fields(value):
        yield from _flatten_parameters(
            getattr(value, field.name), f"{name}.{field.name}"
        )


def _serialize_value(value: Any) -> bytes:
    if not isinstance(value, np.ndarray):
        return json.dumps(value).encode()
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Store a language model, URL model or vector index. An earlier one is replaced whole."""
    staged, parameters = new_staging_path(folder), []
    for name, value in _flatten_parameters(model, type(model).__name__):
        if isinstance(value, DataFrame):
            value.write.parquet(f"{staged}/{name}")
        else:
            parameters.append((name, _serialize_value(value)))
    create_local_dataframe(spark, parameters, _PARAMETER_SCHEMA).write.parquet(
        f"{staged}/parameters"
    )
    publish(spark, staged)


def load_model(spark: SparkSession, kind: type[Model], folder: str) -> Model:
    """The model that :func:`save_model` stored. It is an error if that was of another ``kind``."""
    repair(spark, folder)
    parameters = dict(
        spark.read.schema(_PARAMETER_SCHEMA).parquet(f"{folder}/parameters").collect()
    )
    if not all(name.startswith(f"{kind.__name__}.") for name in parameters):
        raise ValueError(f"{folder} holds no {kind.__name__}")

    def load(part: type, name: str) -> Any:
        if is_dataclass(part):
            return part(
                *(load(field.type, f"{name}.{field.name}") for field in fields(part))
            )
        if part is DataFrame:
            return spark.read.parquet(f"{folder}/{name}")
        if part is np.ndarray:
            return np.load(io.BytesIO(parameters[name]), allow_pickle=False)
        return part(json.loads(parameters[name]))

    return load(kind, kind.__name__)

"""Storing fitted models and vector indexes, so that one job fits and later jobs apply.

A model is a folder that Spark writes and reads, and so may lie in any store. Its table ``parts``
has one row for each array or setting, and the entries of an index are a table beside it. Nothing is
pickled, so loading a model runs no code from it.
"""

import io
import json
from collections.abc import Iterator
from dataclasses import is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from isotherm.filesystem import exists
from isotherm.frames import create_small_dataframe

Model = TypeVar("Model")

PARTS_SCHEMA = "name string, data binary"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write language filters, a quality or masked model, or a vector index to the new ``path``.

    The metadata of a quality model must name columns, because an expression cannot be stored.
    ``parts`` is written last, so a save that was stopped cannot be loaded.
    """
    if exists(spark, path):
        raise FileExistsError(f"A model needs a new folder, and {path} exists")
    parts = dict(_flatten_fields(type(model).__name__, model))
    tables = {name: part for name, part in parts.items() if isinstance(part, DataFrame)}
    encoded = [
        (name, _serialize_part(name, part))
        for name, part in parts.items()
        if name not in tables
    ]
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    create_small_dataframe(spark, encoded, PARTS_SCHEMA).write.parquet(f"{path}/parts")


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """The model of class ``kind`` that :func:`save_model` wrote to ``path``."""
    stored = dict(spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts").collect())

    def restore(name: str, declared: type):
        if is_dataclass(declared):
            fields = get_type_hints(declared).items()
            return declared(
                **{field: restore(f"{name}.{field}", each) for field, each in fields}
            )
        if declared is DataFrame:
            return spark.read.parquet(f"{path}/{name}")
        return _deserialize_part(bytes(stored[name]), declared)

    if {name.partition(".")[0] for name in stored} != {kind.__name__}:
        raise ValueError(f"{path} holds no {kind.__name__}")
    return restore(kind.__name__, kind)


def _flatten_fields(name: str, value: object) -> Iterator[tuple[str, object]]:
    """The leaves of nested dataclasses, under dotted names."""
    if is_dataclass(value):
        for field in get_type_hints(type(value)):
            yield from _flatten_fields(f"{name}.{field}", getattr(value, field))
    else:
        yield name, value


def _serialize_part(name: str, part: object) -> bytes:
    def refuse(value):
        raise ValueError(
            f"{name} holds {value!r}, which cannot be stored; name a column instead"
        )

    file = io.BytesIO()
    if isinstance(part, np.ndarray):
        np.save(file, part, allow_pickle=False)
    elif isinstance(part, pa.Array):
        pq.write_table(pa.table({"values": part}), file)
    else:
        plain = part.item() if isinstance(part, np.generic) else part
        file.write(json.dumps(plain, default=refuse).encode())
    return file.getvalue()


def _deserialize_part(data: bytes, declared: type) -> object:
    if declared is np.ndarray:
        return np.load(io.BytesIO(data), allow_pickle=False)
    if declared is pa.BinaryArray:
        return pq.read_table(io.BytesIO(data))["values"].combine_chunks()
    return json.loads(data)

"""Keeping a fitted classifier or a built index for later applications.

Its tables become Parquet folders, written by the executors. Its arrays and settings, whose size
does not depend on the data, go into one file. That comes last, so half a save cannot be loaded.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import fields, is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from moodmill.sources.files import SharedPath

Fitted = TypeVar("Fitted")

_ARRAYS_FILE = "arrays.npz"


def save(spark: SparkSession, fitted: object, folder: str) -> None:
    """Store a quality or toxicity classifier, a hash forest or an impact index in a new folder."""
    target = SharedPath(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    arrays, content = {}, io.BytesIO()
    for name, part in _parts(fitted, type(fitted).__name__):
        if isinstance(part, DataFrame):
            part.write.parquet((target / name).location)
        else:
            arrays[name] = part
    np.savez(content, allow_pickle=False, **arrays)
    (target / _ARRAYS_FILE).create(content.getvalue())


def load(spark: SparkSession, kind: type[Fitted], folder: str) -> Fitted:
    """The ``kind`` of object that ``save`` stored in ``folder``."""
    source = SharedPath(spark, folder)
    if not (source / _ARRAYS_FILE).exists():
        raise FileNotFoundError(f"Nothing was saved completely in {folder}")
    arrays = np.load(
        io.BytesIO((source / _ARRAYS_FILE).read_bytes()), allow_pickle=False
    )
    if not all(name.startswith(f"{kind.__name__}.") for name in arrays):
        raise ValueError(f"{folder} holds no {kind.__name__}")

    def restored(part: type, name: str):
        if is_dataclass(part):
            inner = get_type_hints(part).items()
            return part(
                **{field: restored(hint, f"{name}.{field}") for field, hint in inner}
            )
        if part is DataFrame:
            return spark.read.parquet((source / name).location)
        return arrays[name] if part is np.ndarray else arrays[name].item()

    return restored(kind, kind.__name__)


def _parts(whole: object, name: str) -> Iterator[tuple[str, object]]:
    if not is_dataclass(whole):
        yield name, whole
        return
    for field in fields(whole):
        yield from _parts(getattr(whole, field.name), f"{name}.{field.name}")

"""Vectors as packed bytes, so that blocks of them become matrices at once."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(packed: Iterable[bytes]) -> np.ndarray:
    """Packed vectors of one length as the rows of a double-precision matrix."""
    packed = list(packed)
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def _pack(batches):
    for batch in batches:
        vectors = batch.column(1)
        flat, counts = vectors.flatten(), np.diff(vectors.offsets.to_numpy()) * vectors.is_valid().to_numpy(False)
        values = np.nan_to_num(flat.to_numpy(False).astype(np.float64), nan=np.nan, posinf=np.nan, neginf=np.nan)
        ends = np.cumsum(counts)
        packed = []
        for a, b in zip(ends - counts, ends):
            row = values[a:b]
            packed.append(row.tobytes() if b > a and row.any() and not np.isnan(row).any() else None)
        columns = [batch.column(0), pa.array(counts, pa.int32()), pa.array(packed, pa.binary()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["id", "length", "vector", *batch.schema.names[2:]])


def packed_vectors(df: DataFrame, key: str, vector: str, **more) -> DataFrame:
    """(id, length, vector as packed doubles, further columns) of the usable vectors.

    Left out are rows without a key and vectors that are NULL, empty, all zero or hold NULL or non-finite components.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), *[c.alias(n) for n, c in more.items()])
    further = "".join(f", {n} {t}" for n, t in rows.dtypes[2:])
    return rows.filter("id IS NOT NULL").mapInArrow(_pack, "id long, length int, vector binary" + further).filter("vector IS NOT NULL")

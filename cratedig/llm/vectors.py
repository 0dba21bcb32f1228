"""Vectors as rows of whole numbers, for the operators that must add them up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null and has neither null nor non-finite components."""
    rows = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & F.coalesce(finite, F.lit(False)))


def whole_numbers(vectors: pa.Array, scale: int, width: int, limit: int = 1 << 62) -> np.ndarray:
    """floor(scale * x) of every component, one row for each vector; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() >= limit:
        raise ValueError(f"a vector's component is too large: {scale} times it must stay below {limit}")
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out

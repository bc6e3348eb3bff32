"""Vectors as rows of matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, component=lambda x: x) -> DataFrame:
    """(vec_id, vector) of the vectors that are not NULL and hold no NULL, NaN or infinite component.

    ``component`` maps every component, given as a double.
    """
    v = F.col("embedding").cast("array<double>")
    known: Column = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & known).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(v, component).alias("vector"))


def as_matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width``; shorter ones are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out

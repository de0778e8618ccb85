"""Selecting the embedding vectors that can be compared."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, list[int]]:
    """Rows (vec_id, embedding) with a direction, and the numbers of components that occur.

    Left out are null vectors, zero vectors and those that hold null or
    non-finite components. Only vectors of equal length can be compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").where(finite & some)
    return rows, sorted(r["n"] for r in rows.select(F.size("embedding").alias("n")).distinct().collect())


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)

"""Reading embedding vectors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, *keep: str | Column) -> DataFrame:
    """``keep`` columns plus ``vector`` (array<double>) of the rows whose ``embedding`` has a direction.

    Left out are rows without an id or vector, and vectors that are all zero
    or hold a NULL, NaN or infinity.
    """
    df = df.select(*keep, F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def matrix(vectors: Iterable) -> np.ndarray:
    """Rows of numbers, or of the bytes of doubles, as one matrix."""
    rows = [np.frombuffer(v) if isinstance(v, bytes) else np.asarray(v, dtype=np.float64) for v in vectors]
    return np.stack(rows) if rows else np.zeros((0, 0))

"""Embedding vectors as packed doubles, which travel and stack faster than arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType


@F.arrow_udf(BinaryType())
def _packed(vectors: pa.Array) -> pa.Array:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8")
    width = len(flat) // max(1, len(vectors))
    return pa.array([row.tobytes() for row in flat.reshape(len(vectors), width)], pa.binary())


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, vector) of the rows whose vector is not null, empty or zero and has finite components only.

    Reads ``vec_id`` and ``embedding``; all vectors of a table have one length. Rows
    without an id are left out.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite & F.exists(value, lambda x: x != 0))
    return usable.select(F.col("vec_id").alias("id"), _packed("embedding").alias("vector"))


def stacked(vectors) -> np.ndarray:
    """Packed vectors as the rows of a matrix."""
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)

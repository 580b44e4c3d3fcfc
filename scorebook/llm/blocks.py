"""Comparing all rows that share a bucket, in blocks of bounded size.

A bucket of any size is cut into chunks, and every two chunks of it meet in a
block of their own, so no task holds a whole bucket and no pair is missed. Rows
alone in their bucket are dropped. Comparisons run on arrays of whole blocks and
return counts or links that span a block's groups, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

CHUNK_ROWS = 512


def in_blocks(rows: DataFrame, chunk_rows: int = CHUNK_ROWS, details: DataFrame | None = None) -> DataFrame:
    """Deal ``rows`` (bucket, id, ...) out to blocks; adds ``chunk``, ``low`` and ``high``.

    ``details`` (id, ...) holds further columns, which only rows that share a bucket take along.

    Rows of a block share (bucket, low, high) and lie together in one partition.
    Two rows meet in exactly one block where their chunks are ``low`` and ``high``.
    """
    chunks = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select("bucket", F.ceil(F.col("_n") / chunk_rows).cast("int").alias("_chunks")))
    placed = (rows.join(chunks, "bucket")
              .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("_chunks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
              .withColumn("low", F.least("chunk", "_other")).withColumn("high", F.greatest("chunk", "_other"))
              .drop("_chunks", "_other"))
    if details is not None:
        placed = placed.join(details, "id")
    keys = ["bucket", "low", "high"]
    return placed.repartition(*keys).sortWithinPartitions(*keys, "id")


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames of whole blocks with the number of the block of each row, from sorted batches."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        key = batch[["bucket", "low", "high"]].to_numpy()
        last = int(np.flatnonzero((key[1:] != key[:-1]).any(1))[-1]) + 1 if (key != key[-1]).any() else 0
        if last:
            yield _numbered(batch.iloc[:last].reset_index(drop=True))
        held = batch.iloc[last:]
    if held is not None and len(held):
        yield _numbered(held.reset_index(drop=True))


def _numbered(frame: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    key = frame[["bucket", "low", "high"]].to_numpy()
    return frame, np.concatenate(([0], np.cumsum((key[1:] != key[:-1]).any(1))))


def linked_groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, one row that stands for all that the pairs (i, j) connect it with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j, root[i], root[j]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new

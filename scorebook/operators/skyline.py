"""Rows that no other row beats in several columns at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MERGED_AT_ONCE = 16


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The distinct points for which no other is at least as good in every column and better in one."""
    points = np.unique(points, axis=0)[::-1]
    kept: list[np.ndarray] = []
    # in this order a point can only be beaten by one before it
    while len(points):
        kept.append(points[0])
        points = points[~(points <= points[0]).all(axis=1)]
    return np.array(kept).reshape(len(kept), -1)


def skyline(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``df`` that no other beats in ``columns``, larger being better and none null.

    Rows equal in all of them stay or go together. Each task drops what is beaten
    within its own rows, and the rest is merged in rounds of fewer and fewer tasks,
    so only unbeaten points of large parts ever meet in one task.
    """
    def local(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.empty((0, len(columns)))
        for batch in batches:
            best = unbeaten(np.concatenate([best, batch.to_numpy(float)]))
        yield pd.DataFrame(best, columns=columns)

    *lead, last = columns
    # of points alike in all but one column only the best can be unbeaten
    points = df.groupBy(*lead).agg(F.max(last).alias(last)).select(*[F.col(c).cast("double") for c in columns])
    schema = ", ".join(f"`{c}` double" for c in columns)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.mapInPandas(local, schema)
    while tasks > 1:
        tasks = -(-tasks // MERGED_AT_ONCE)
        points = points.repartition(tasks).mapInPandas(local, schema)
    named = points.toDF(*[f"_best_{c}" for c in columns])
    same = reduce(Column.__and__, [F.col(c).cast("double") == F.col(f"_best_{c}") for c in columns])
    return df.join(named, same, "left_semi")

"""Near-duplicate embedding vectors by Euclidean locality-sensitive hashing.

Normalised vectors are projected on random directions whose offsets are cut into
cells of fixed width; ``PROJECTIONS`` cells together name a bucket, once for each
of ``TABLES`` tables. At cosine 0.9 two vectors share some bucket with chance
0.96, closer ones almost surely, unrelated ones with chance 0.003. Ids meet in
their buckets first, and only those that share one take their vectors along. All
vectors of a bucket are then compared by exact cosine in blocks; a pair counts in
the first table where it meets. Equal vectors are compared once and count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from scorebook.llm.blocks import in_blocks, linked_groups, whole_blocks
from scorebook.llm.components import connected_components
from scorebook.llm.storage import checkpointed, read, written
from scorebook.llm.vectors import stacked, usable_vectors

MIN_COSINE = 0.9
TABLES = 50
PROJECTIONS = 14
CELL_WIDTH = 2.0
SEED = 5
_SMALL_BLOCK = 32  # blocks of up to so many rows are compared together


def _units(vectors) -> np.ndarray:
    x = stacked(vectors)
    x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of tiny and huge components in range
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def bucket_names(units: np.ndarray) -> np.ndarray:
    """One 32-bit bucket name per vector and table."""
    random = np.random.default_rng(SEED)
    directions = random.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    offsets = random.uniform(0, CELL_WIDTH, TABLES * PROJECTIONS)
    cells = np.floor((units @ directions + offsets) / CELL_WIDTH).astype(np.int64)
    mixers = random.integers(1, 1 << 62, PROJECTIONS) | 1
    return ((cells.reshape(-1, TABLES, PROJECTIONS) * mixers).sum(2) >> 32).astype(np.int32)


def _hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            names = bucket_names(_units(batch["vector"]))
            yield batch.assign(names=[row.tobytes() for row in names], buckets=list(names))


def _near_pairs(units: np.ndarray, block: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near rows of the same block: the pairs of all small blocks at once, then those of each larger one."""
    sizes = np.bincount(block)
    ends = np.cumsum(sizes)
    small = (sizes <= _SMALL_BLOCK)[block]
    first, second = [], []
    for step in range(1, _SMALL_BLOCK):
        i = np.flatnonzero(small[step:] & (block[step:] == block[:-step]))
        i = i[(units[i] * units[i + step]).sum(1) >= min_cosine]
        first.append(i)
        second.append(i + step)
    yield np.concatenate(first), np.concatenate(second)
    for large in np.flatnonzero(sizes > _SMALL_BLOCK):
        start = ends[large] - sizes[large]
        part = units[start:ends[large]]
        i, j = np.nonzero(np.triu(part @ part.T >= min_cosine, 1))
        yield i + start, j + start


def _compare(batches: Iterator[pd.DataFrame], min_cosine: float) -> Iterator[pd.DataFrame]:
    for frame, block in whole_blocks(batches):
        ids, chunk, members, low, high = (frame[c].to_numpy() for c in ("id", "chunk", "members", "low", "high"))
        table = frame["bucket"].to_numpy() % TABLES
        names = np.frombuffer(b"".join(frame["names"]), np.int32).reshape(len(frame), TABLES)
        n_links, root = np.zeros(len(frame), np.int64), ids.copy()
        for i, j in _near_pairs(_units(frame["vector"]), block, min_cosine):
            here = (np.minimum(chunk[i], chunk[j]) == low[i]) & (np.maximum(chunk[i], chunk[j]) == high[i]) & (ids[i] != ids[j])
            i, j = i[here], j[here]
            for earlier in range(TABLES):
                if not len(i):
                    break
                new = (names[i, earlier] != names[j, earlier]) | (earlier >= table[i])
                i, j = i[new], j[new]
            if len(i):
                np.add.at(n_links, i, members[j])
                np.add.at(n_links, j, members[i])
                group = linked_groups(len(frame), i, j)
                moved = group != np.arange(len(frame))
                root[moved] = ids[group[moved]]
        linked = n_links > 0
        yield pd.DataFrame({"id": ids[linked], "n_links": n_links[linked], "root": root[linked]})


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors at ``min_cosine`` or closer, and
    ``component_id`` is the smallest vec_id reachable through such links. Null,
    zero and non-finite vectors link with nothing, nor do those without an id. Rows
    alike in id and vector count once; if an id has several vectors, their links add
    up and they do not link with each other.
    """
    usable = usable_vectors(embeddings).distinct()
    different = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("members"))
    different = written(different.mapInPandas(
        _hash, "vector binary, id long, members long, names binary, buckets array<int>"), "vectors")
    buckets = different.select("id", F.posexplode("buckets").alias("table", "name")).select(
        "id", (F.col("name").cast("long") * TABLES + F.col("table")).alias("bucket"))
    found = checkpointed(in_blocks(buckets, details=different.drop("buckets")).mapInPandas(
        partial(_compare, min_cosine=min_cosine), "id long, n_links long, root long"))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = different.select("vector", F.col("id").alias("first"), "members")
    per_id = (usable.join(groups, "vector").join(links, "first", "left")
              .join(components.withColumnRenamed("node", "first"), "first", "left").groupBy(F.col("id").alias("vec_id"))
              .agg(F.sum(F.coalesce("n_links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                   F.min(F.coalesce("component", "first")).alias("component_id")))
    return (embeddings.select("vec_id").join(per_id, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark, root: str) -> DataFrame:
    return near_duplicate_vectors(read(spark, root, "embeddings"))

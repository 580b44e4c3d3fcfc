"""Nearest neighbours by inner product, found along shifted Hilbert curves.

Vectors are projected to a few dimensions, once per ordering with another
projection and shift, and sorted by their place on a Hilbert curve; Spark
range-partitions each ordering. A query is compared with the vectors around it
on every curve, and the merged best give it a threshold. Where vectors have no
near neighbours to speak of, windows of any fixed size miss some; so the windows
then widen to all blocks of the first curve, except those whose centre and
radius prove that nothing inside reaches the threshold. That is decided from one
row per block, before any query travels to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.llm.storage import checkpointed, read
from scorebook.llm.vectors import stacked, usable_vectors
from scorebook.operators.sequence import number_rows

NEIGHBOURS = 20
ORDERINGS = 4
WINDOW_ROWS = 100
BLOCK_ROWS = 4096
OUTLINES = 256  # blocks that a group of queries is held against at once
DIMENSIONS, BITS = 8, 7
SEED = 9
_SLACK = 1e-9  # matrix products may differ from exact sums by less


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative cells below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections from the largest cube to the smallest
        low = bit - 1
        for k in range(dims):
            flip = (x[k] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[k] ^= swap
        bit >>= 1
    for k in range(1, dims):
        x[k] ^= x[k - 1]
    fix, bit = np.zeros_like(x[0]), 1 << (bits - 1)
    while bit > 1:
        fix ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= fix
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for k in range(dims):
            place = place << 1 | (x[k] >> level & 1)
    return place


def _places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if not len(batch):
            continue
        x = stacked(batch["vector"])
        x = x / np.abs(x).max(1, keepdims=True)  # keeps squares of tiny and huge components in range
        units = x / np.sqrt((x * x).sum(1, keepdims=True))
        random, places = np.random.default_rng(SEED), []
        for _ in range(ORDERINGS):
            projected = units @ random.standard_normal((x.shape[1], DIMENSIONS)) + random.uniform(-0.5, 0.5, DIMENSIONS)
            cells = np.clip((projected + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1)
            places.append(hilbert_places(cells, BITS))
        yield batch.assign(places=list(np.stack(places, 1)))


def _best(query_ids, queries, ids, vectors, at_least, wanted: int) -> pd.DataFrame:
    """Each query's ``wanted`` largest exact inner products that reach its threshold."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if rough.shape[1] > wanted:
        at_least = np.maximum(at_least, np.partition(rough, -wanted, axis=1)[:, -wanted])
    i, j = np.nonzero((rough >= at_least[:, None] - _SLACK) & (rough > -np.inf))
    return pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": (queries[i] * vectors[j]).sum(1)})


def _search_windows(batches: Iterator[pd.DataFrame], every: int, wanted: int) -> Iterator[pd.DataFrame]:
    """Compare queries with the rows around them, a stretch of the curve at a time, overlapping by a window."""
    held = None
    for batch in batches:
        fresh = 0 if held is None else len(held)
        frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ids, vectors, ordering = frame["id"].to_numpy(), stacked(frame["vector"]), frame["ordering"].to_numpy()
        for start in range(max(0, fresh - WINDOW_ROWS), len(frame), WINDOW_ROWS):
            own = slice(start, start + WINDOW_ROWS)
            around = slice(max(0, start - WINDOW_ROWS), start + 2 * WINDOW_ROWS)
            asks = np.flatnonzero(ids[own] % every == 0) + start
            if len(asks):
                near = np.flatnonzero(ordering[around] == ordering[start]) + around.start
                yield _best(ids[asks], vectors[asks], ids[near], vectors[near], np.full(len(asks), -np.inf), wanted)
        held = frame.iloc[-2 * WINDOW_ROWS:]


def _outline(rows: pd.DataFrame) -> pd.DataFrame:
    """Centre of a block and distance of the row farthest from it."""
    vectors = stacked(rows["vector"])
    centre = vectors.mean(0)
    radius = np.sqrt(((vectors - centre) ** 2).sum(1).max())
    return pd.DataFrame({"block": [rows["block"].iat[0]], "centre": [centre.tobytes()], "radius": [radius]})


def _within_reach(asks: pd.DataFrame, outlines: pd.DataFrame) -> pd.DataFrame:
    """The blocks that may hold a row which reaches a query's threshold."""
    if not len(asks) or not len(outlines):
        return pd.DataFrame({"query_id": [], "block": [], "part": []})
    queries = stacked(asks["query"])
    norms = np.sqrt((queries * queries).sum(1))
    reach = queries @ stacked(outlines["centre"]).T + norms[:, None] * outlines["radius"].to_numpy()
    i, j = np.nonzero(reach >= asks["at_least"].to_numpy()[:, None] - _SLACK)
    return pd.DataFrame({"query_id": asks["query_id"].to_numpy()[i], "block": outlines["block"].to_numpy()[j],
                         "part": asks["part"].to_numpy()[i]})


def _search_block(asks: pd.DataFrame, rows: pd.DataFrame, wanted: int) -> pd.DataFrame:
    if not len(asks) or not len(rows):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return _best(asks["query_id"].to_numpy(), stacked(asks["query"]), rows["id"].to_numpy(), stacked(rows["vector"]),
                 asks["at_least"].to_numpy(), wanted)


def _ranked(found: DataFrame, wanted: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted))


def _parts(rows: int, size: int = BLOCK_ROWS) -> Column:
    return F.sequence(F.lit(0), F.lit(max(0, rows - 1) // size))


def nearest_neighbours(embeddings: DataFrame, every: int, wanted: int = NEIGHBOURS) -> DataFrame:
    """The ``wanted`` largest inner products of each query: query_id, rank (from 1), vec_id, score.

    Queries are the rows whose vec_id is divisible by ``every``, candidates all
    rows with another vec_id; ties go to the smaller one. Null, zero and
    non-finite vectors take no part. Fewer candidates give fewer rows. The last
    step moves a query to the blocks within its reach, and a block once for each
    ``BLOCK_ROWS`` queries of which one reaches it. Where no block can be ruled
    out, its cost grows with queries times rows, divided by ``BLOCK_ROWS``.
    """
    placed = checkpointed(usable_vectors(embeddings).mapInPandas(_places, "id long, vector binary, places array<long>"))
    curves = (placed.select("id", "vector", F.posexplode("places").alias("ordering", "place"))
              .repartitionByRange("ordering", "place", "id").sortWithinPartitions("ordering", "place", "id"))
    result = "query_id long, vec_id long, score double"
    near = checkpointed(_ranked(curves.mapInPandas(partial(_search_windows, every=every, wanted=wanted), result), wanted))

    asks = placed.where(F.col("id") % every == 0)
    n_rows, n_asks = placed.count(), asks.count()
    worst = near.where(F.col("rank") == wanted).select(F.col("query_id").alias("id"), F.col("score").alias("at_least"))
    asked = (asks.join(worst, "id", "left").select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"),
        F.coalesce("at_least", F.lit(float("-inf"))).alias("at_least"),
        F.pmod(F.xxhash64("id"), F.lit(max(0, n_asks - 1) // BLOCK_ROWS + 1)).cast("int").alias("part")))
    blocks = _in_curve_order(placed)
    outlines = (blocks.groupBy("block").applyInPandas(_outline, "block int, centre binary, radius double")
                .withColumn("chunk", F.floor(F.col("block") / OUTLINES).cast("int")).withColumn("part", F.explode(_parts(n_asks))))
    reached = checkpointed(
        asked.withColumn("chunk", F.explode(_parts(n_rows, BLOCK_ROWS * OUTLINES))).groupBy("chunk", "part")
        .cogroup(outlines.groupBy("chunk", "part")).applyInPandas(_within_reach, "query_id long, block int, part int"))
    asked = asked.join(reached.select("query_id", "block"), "query_id")
    blocks = blocks.join(reached.select("block", "part").distinct(), "block")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return _search_block(left, right, wanted)

    rest = asked.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInPandas(search, result)
    return _ranked(near.select("query_id", "vec_id", "score").unionByName(rest), wanted).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _in_curve_order(placed: DataFrame) -> DataFrame:
    """(id, vector, block): the rows cut into blocks of ``BLOCK_ROWS`` along the first curve."""
    numbered = number_rows(placed.select("id", "vector", F.col("places")[0].alias("place")), ["place", "id"], "_row", start=0)
    return numbered.select("id", "vector", F.floor(F.col("_row") / BLOCK_ROWS).cast("int").alias("block"))


def embedding_neighbours(spark, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector of ``embeddings``."""
    return nearest_neighbours(read(spark, root, "embeddings"), every=20)

"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are learnt from all vectors by Lloyd's algorithm on whole numbers, so
results don't depend on how the table is dealt over tasks. Vectors are stored in
blocks, once, with a tree over each part: halves of halves of the points, with the
box around every node and the sum of its points. A round sets these trees against a
tree over the entries. Bounds on the distance between two boxes rule most pairs of
nodes out; a node that one entry is left for gives it its stored sum as a whole,
and only the points of uncertain leaves are compared one by one.

Tasks return sums per entry, so what reaches the driver depends on the size of the
codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorebook.llm.storage import read, written

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEPS = 4096  # whole numbers between two components that are 1 apart
BLOCK_ROWS = 4096
LEAF_ROWS = 16
# whole numbers below this keep the squared distance of vectors of 1024 components within 64 bits
_LARGEST = 1 << 25

_BLOCK = "vec_id array<long>, label array<int>, points binary, places binary, low binary, high binary, sums binary"


def _levels(rows: int, leaf: int) -> int:
    """How often ``rows`` rows are halved until no node has more than ``leaf``."""
    return max(0, int(np.ceil(np.log2(max(rows, 1) / leaf))))


def _edges(rows: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin, and the end of the last."""
    return np.arange((1 << level) + 1) * rows >> level


class PartTree:
    """A tree over points: their order, and the box and the sum of every node, level after level."""

    def __init__(self, points: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.points, self.places, self.low, self.high, self.sums = points, places, low, high, sums

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> PartTree:
        """Halve each node by the rank of its points along the side on which they spread most."""
        rows, levels = len(points), _levels(len(points), leaf)
        places = np.arange(rows)
        for level in range(levels):
            edges = _edges(rows, level)
            for start, end in zip(edges[:-1], edges[1:]):
                own = places[start:end]
                side = np.argmax(np.ptp(points[own], axis=0))
                places[start:end] = own[np.argsort(points[own, side], kind="stable")]
        ordered = points[places]
        starts = [_edges(rows, level)[:-1] for level in range(levels + 1)]
        return cls(points, places, *[np.concatenate([f.reduceat(ordered, s, axis=0) for s in starts])
                                     for f in (np.minimum, np.maximum, np.add)])


def _squared_gap(low, high, other_low, other_high) -> np.ndarray:
    """Least squared distance between boxes."""
    return (np.maximum(0, np.maximum(low - other_high, other_low - high)) ** 2).sum(-1)


def _squared_reach(low, high, other_low, other_high) -> np.ndarray:
    """Largest squared distance between points of two boxes."""
    return (np.maximum(high - other_low, other_high - low) ** 2).sum(-1)


def _possible(low: np.ndarray, high: np.ndarray, entries: PartTree, open_pairs: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to a point of each box, out of ``open_pairs`` (boxes x entries).

    Goes down the tree of entries with all boxes at once. An entry goes too if another
    is nearer, or as near and before it, to every point of the box.
    """
    rows, low, high = len(entries.points), low[:, None], high[:, None]
    alive = np.ones((len(low), 1), bool)
    for level in range(_levels(rows, 1) + 1):
        nodes = slice((1 << level) - 1, (2 << level) - 1)
        box = entries.low[nodes], entries.high[nodes]
        if level:
            alive = np.repeat(alive, 2, axis=1)
        reach = np.where(alive, _squared_reach(low, high, *box), np.iinfo(np.int64).max)
        alive &= _squared_gap(low, high, *box) <= reach.min(axis=1, keepdims=True)
    edges = _edges(rows, _levels(rows, 1))
    possible = np.zeros((len(low), rows), bool)
    possible[:, entries.places] = np.repeat(alive, np.diff(edges), axis=1)
    possible &= open_pairs
    all_entries = entries.points
    middle = np.where(possible, _squared_gap((low + high) // 2, (low + high) // 2, all_entries, all_entries),
                      np.iinfo(np.int64).max)
    best = middle.argmin(axis=1)
    towards = all_entries - all_entries[best][:, None]
    squares = (all_entries ** 2).sum(1)
    lead = squares - squares[best][:, None] - 2 * np.maximum(low * towards, high * towards).sum(-1)
    beaten = (lead > 0) | ((lead == 0) & (np.arange(rows) > best[:, None]))
    return possible & ~beaten


def nearest_entries(tree: PartTree, entries: PartTree) -> tuple[list[tuple[np.ndarray, np.ndarray, int]], np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones.

    Returns whole nodes as (nodes, entry of each, level), then the other points and their entries.
    """
    rows, last = len(tree.points), _levels(len(tree.points), LEAF_ROWS)
    nodes, whole = np.zeros(1, int), []
    open_pairs = np.ones((1, len(entries.points)), bool)
    for level in range(last + 1):
        at = (1 << level) - 1 + nodes
        open_pairs = _possible(tree.low[at], tree.high[at], entries, open_pairs)
        sure = open_pairs.sum(axis=1) == 1
        whole.append((nodes[sure], open_pairs[sure].argmax(axis=1), level))
        nodes, open_pairs = nodes[~sure], open_pairs[~sure]
        if level < last:
            nodes = (2 * nodes[:, None] + np.arange(2)).ravel()
            open_pairs = np.repeat(open_pairs, 2, axis=0)
    edges = _edges(rows, last)
    sizes = edges[nodes + 1] - edges[nodes]
    points = tree.places[_ranges(edges[nodes], sizes)]
    squares = ((tree.points[points][:, None] - entries.points) ** 2).sum(-1)
    return whole, points, np.where(np.repeat(open_pairs, sizes, axis=0), squares, np.iinfo(np.int64).max).argmin(axis=1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _blocks(width: int, parts: int):
    """Arrow function from vectors to blocks of ``_BLOCK``."""

    def block(rows: pa.RecordBatch) -> pa.RecordBatch:
        flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
        points = np.floor(flat * STEPS).astype(np.int64).reshape(len(rows), parts, width // parts)
        trees = [PartTree.build(points[:, part], LEAF_ROWS) for part in range(parts)]
        fields = [(points, "<i4"), *[(np.stack([getattr(t, name) for t in trees]), kind) for name, kind in
                                     (("places", "<i4"), ("low", "<i4"), ("high", "<i4"), ("sums", "<i8"))]]
        values = [[rows.column("vec_id")], [rows.column("label")], *[[a.astype(kind).tobytes()] for a, kind in fields]]
        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array([v[0].to_pylist()] if t != pa.binary() else v, t)
                                           for v, t in zip(values, types)],
                                          ["vec_id", "label", "points", "places", "low", "high", "sums"])

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield block(batch.slice(start, BLOCK_ROWS))

    return blocks


def _trees(batch: pa.RecordBatch, row: int, width: int, parts: int) -> list[PartTree]:
    """The trees over the parts of one stored block."""
    def numbers(name: str, kind: str, *shape: int) -> np.ndarray:
        return np.frombuffer(batch.column(name)[row].as_py(), kind).astype(np.int64).reshape(*shape)

    side = width // parts
    points = numbers("points", "<i4", -1, parts, side)
    places = numbers("places", "<i4", parts, -1)
    boxes = [numbers(name, kind, parts, -1, side) for name, kind in (("low", "<i4"), ("high", "<i4"), ("sums", "<i8"))]
    return [PartTree(points[:, part], places[part], *[b[part] for b in boxes]) for part in range(parts)]


def _entry_sums(codebooks: np.ndarray, width: int):
    """Arrow function from blocks to (part, entry, place, total, size): the sums of each entry's points."""
    parts, entries, side = codebooks.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [PartTree.build(book, 1) for book in codebooks]
        total, size = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                for part, tree in enumerate(_trees(batch, row, width, parts)):
                    whole, points, nearest = nearest_entries(tree, books[part])
                    for nodes, entry, level in whole:
                        np.add.at(total[part], entry, tree.sums[(1 << level) - 1 + nodes])
                        edges = _edges(len(tree.points), level)
                        np.add.at(size[part], entry, edges[nodes + 1] - edges[nodes])
                    np.add.at(total[part], nearest, tree.points[points])
                    np.add.at(size[part], nearest, 1)
        at = np.indices(codebooks.shape).reshape(3, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*at, total.ravel(), np.repeat(size.ravel(), side))],
                                         ["part", "entry", "place", "total", "size"])

    return sums


def _codes(codebooks: np.ndarray, width: int):
    """Arrow function from blocks to (vec_id, label, code, error)."""
    parts = len(codebooks)

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [PartTree.build(book, 1) for book in codebooks]
        for batch in batches:
            for row in range(len(batch)):
                trees = _trees(batch, row, width, parts)
                code = np.zeros((len(trees[0].points), parts), np.int64)
                error = np.zeros(len(code), np.int64)
                for part, tree in enumerate(trees):
                    whole, points, nearest = nearest_entries(tree, books[part])
                    code[points, part] = nearest
                    for nodes, entry, level in whole:
                        edges = _edges(len(code), level)
                        sizes = edges[nodes + 1] - edges[nodes]
                        code[tree.places[_ranges(edges[nodes], sizes)], part] = np.repeat(entry, sizes)
                    error += ((tree.points - codebooks[part][code[:, part]]) ** 2).sum(1)
                text = ["".join(f"{entry:02x}" for entry in one) for one in code]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values, pa.array(text), pa.array(error)],
                    ["vec_id", "label", "code", "error"])

    return codes


def _usable(vector: str) -> Column:
    """True for vectors without null, non-finite or huge components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < _LARGEST / STEPS), F.lit(False)))


def compressed_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                       rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks (parts x entries x components).

    Reads ``vec_id``, ``embedding`` and ``label``. A component x counts as
    floor(4096 x). The codebooks start with the vectors of the smallest ids (null
    last, then by content); in each round an entry moves to the floor of its parts'
    mean, and stays if it has none. Vectors that are null or hold null or non-finite
    components, or such of 8192 or more, are left out. Shorter vectors are filled up
    with zeros to the longest, and all to a multiple of ``parts``. Repeated rows are
    coded each; without vectors there are no codebooks.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for each part")
    vectors = embeddings.where(_usable("embedding")).select("vec_id", F.col("label").cast("int").alias("label"),
                                                            F.col("embedding").cast("array<double>").alias("vector"))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return (embeddings.sparkSession.createDataFrame([], "vec_id long, label int, code string, error long"),
                np.zeros((parts, 0, 0), np.int64))
    width = max(parts, -(-longest // parts) * parts)
    vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.floor(np.array([r.vector for r in first]) * STEPS).astype(np.int64)
    codebooks = codebooks.reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    blocks = written(vectors.mapInArrow(_blocks(width, parts), _BLOCK), "vector-blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_entry_sums(codebooks, width), "part long, entry long, place long, total long, size long")
        # one row for each component of the codebooks
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
            if r["size"]:
                codebooks[r.part, r.entry, r.place] = r.total // r["size"]
    return blocks.mapInArrow(_codes(codebooks, width), "vec_id long, label int, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code and error, with the error summed over its label and a digest of the codebooks."""
    codes, codebooks = compressed_vectors(read(spark, root, "embeddings"))
    codes = written(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label")

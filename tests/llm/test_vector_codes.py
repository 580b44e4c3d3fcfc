"""Vector codes against a plain Lloyd run on the same whole numbers. All vectors are made up."""

import hashlib
import math
import random

import numpy as np
import pytest

from scorebook.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string, _label int"


def expected(rows, parts=8, entries=16):
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = -(-max(len(r[1]) for r in kept) // parts) * parts
    whole = np.array([[math.floor(4096 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in kept]).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((whole[:, p][:, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)], 1)

    for _ in range(6):
        found = nearest()
        for p, k in np.ndindex(books.shape[:2]):
            own = whole[:, p][found[:, p] == k]
            if len(own):
                books[p, k] = own.sum(0) // len(own)
    found = nearest()
    error = sum(((whole[:, p] - books[p][found[:, p]]) ** 2).sum(-1) for p in range(parts))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = {r[2]: sum(int(e) for o, e in zip(kept, error) if o[2] == r[2]) for r in kept}
    return sorted([(r[0], "".join(f"{k:02x}" for k in code), int(e), labels[r[2]], digest)
                   for r, code, e in zip(kept, found, error)], key=str)


def vectors(n, width, clusters, seed=1):
    """Vectors around a few centres, so that whole nodes of the trees share an entry; every tenth repeats another."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(clusters)]
    rows = [(i, [x + rng.gauss(0, 0.01) for x in rng.choice(centres)], rng.choice([0, 1, None])) for i in range(n)]
    return [(i, rows[i - 1][1] if i % 10 == 9 else v, label) for i, v, label in rows]


ODD = [(1, None, 0), (2, [0.0] * 12, 0), (3, [float("nan")] * 12, 0), (4, [None] * 12, 0), (5, [-0.0001] * 12, None),
       (6, [1.0, 0.5], 1), (6, [1.0, 0.5], 1), (7, [float("-inf")] * 12, 1), (8, [], 1), (None, [0.3] * 12, 2), (9, [700.5] * 12, 2)]


@pytest.mark.parametrize("rows", [vectors(3000, 16, 20), vectors(5, 64, 5), [(i, [0.25] * 8, 1) for i in range(40)], ODD],
                         ids=["clustered", "few", "equal", "odd"])
def test_codes_equal_a_plain_run(spark, scratch_dir, rows):
    table = [(*r, "x", 1) for r in rows]
    spark.createDataFrame(table, SCHEMA).repartition(3).write.parquet(f"{scratch_dir}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, scratch_dir)
    assert found.columns[:5] == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == expected(rows)


def test_whole_nodes_are_assigned():
    points = np.floor(np.array([r[1] for r in vectors(3000, 8, 12)]) * 4096).astype(np.int64)
    whole, single, _ = vector_codes.nearest_entries(
        vector_codes.PartTree.build(points, 16), vector_codes.PartTree.build(points[:16], 1))
    assert len(single) < len(points) / 2 and any(len(nodes) for nodes, _, _ in whole)


def test_no_vectors(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, scratch_dir).count() == 0

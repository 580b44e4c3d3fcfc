"""The manifest's digests and proofs against plain Python trees. All documents are made up."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from scorebook.llm import manifest
from tests.llm.rows import documents, odd_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    spelled = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join(spelled))


def tree(nodes):
    """(root, path of each leaf); a path is a list of the digests before and after."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[i] = place // 16
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*r) for r in by_source[s]]) for s in sources]
    root, tops = tree([t[0] for t in trees])
    found = []
    for source, (subroot, paths), top in zip(sources, trees, tops):
        for row, path in zip(by_source[source], paths):
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            node = leaf(row[0], lowered(row[1]), *row[2:]) if tampered else leaf(*row)
            for before, after in path + top:
                node = digest(before + node + after)
            found.append((row[0], leaf(*row), subroot, root, digest("".join(b + a for b, a in path + top)), node, node == root))
    return sorted(found, key=str)


def many(n, source):
    return [(1000 * ord(source[0]) + i, f"Text {i}", "en", source, i, "b", "w") for i in range(n)]


@pytest.mark.parametrize("rows", [
    odd_documents() + [(None, "No id", "en", "a", None, "b", "w")] * 2 + odd_documents()[:3],
    many(300, "hot") + many(17, "é") + many(16, "Z") + many(1, "one"), many(1, "one")], ids=["odd", "uneven", "single"])
def test_proofs_equal_plain_trees(spark, scratch_dir, rows):
    documents(spark, rows).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = manifest.document_proofs(spark, scratch_dir)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(rows)


def test_some_leaves_are_proved_alone(spark):
    leaves = manifest.ranked_leaves(documents(spark, many(300, "hot") + many(40, "b")))
    stored = manifest.Manifest(leaves)
    some = leaves.where("doc_id % 97 = 0").withColumn("note", F.lit("x"))
    proved = stored.proofs(some).withColumn("end", manifest.folded(F.col("leaf"))).collect()
    assert len(proved) == some.count() > 0
    assert {r.end for r in proved} == {stored.root} and {r.note for r in proved} == {"x"}


def test_no_documents(spark, scratch_dir):
    documents(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    assert manifest.document_proofs(spark, scratch_dir).count() == 0

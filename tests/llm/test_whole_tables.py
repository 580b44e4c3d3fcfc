"""Jobs over stored tables: every column they return, against plain versions. All rows, secrets included, are made up."""

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebook.llm import line_dedup, neighbours, packing, secrets, simhash, token_counts, vector_dedup
from tests.llm.rows import documents, fingerprint, odd_documents, sentence

RULES = (("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
         ("access", r"AKIA[A-Z0-9]+", 0, 0, 20), ("hex", r"[0-9a-f]+", 0, 0, 24),
         ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0, 1),
         ("web_token", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A, 0, 1))


def _texts() -> dict:
    rng = random.Random(21)
    near = sentence(rng, 400).split()
    texts = [row[1] for row in odd_documents()] + [
        " ".join(near), " ".join(near[:-1] + ["other"]), "😀 API_KEY: 'abc.def=1' then AKIA" + "Q7" * 9,
        "-----BEGIN RSA PRIVATE KEY-----\n" + "0a" * 15, f"eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9} passwd=ab"]
    return dict(enumerate(texts))


def _vectors() -> dict:
    rng = np.random.default_rng(22)
    centres = rng.standard_normal((12, 16))
    vectors = [(centres[i % 12] + 0.08 * rng.standard_normal(16)).tolist() for i in range(150)]
    vectors += [vectors[3]] * 3 + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return {i + 1: v for i, v in enumerate(vectors)}


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="scorebook-corpus-")
    rows = [(i, text, "en", "a", None, None, None) for i, text in _texts().items()]
    documents(spark, rows).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(_vectors().items()), "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _components(nodes, linked) -> dict:
    component = {}
    for first in sorted(nodes):
        queue = [] if first in component else [first]
        while queue:
            node = queue.pop()
            if node not in component:
                component[node] = first
                queue += [other for other in nodes if other not in component and linked(node, other)]
    return component


def test_token_counts(spark, root):
    tokenizer, texts = _tokenizer("byte_bpe_50k.json"), _texts()
    expected = {}
    for i, text in texts.items():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[i] = (len((text or "").encode()), n, n > 1024)
    found = token_counts.document_token_counts(spark, root).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == expected


def test_fingerprints_and_groups(spark, root):
    prints = {i: fingerprint(text) for i, text in _texts().items()}
    groups = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = simhash.near_duplicate_documents(spark, root).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert len(set(groups.values())) < len(groups)


def test_packed_pieces(spark, root):
    tokenizer, starts, places = _tokenizer("word_bpe_49k.json"), defaultdict(int), defaultdict(list)
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for i, text in _texts().items()}
    for r in packing.packed_documents(spark, root).orderBy("doc_id", "start").collect():
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert (r.start, r.ids_crc32, r.doc_tokens) == (starts[r.doc_id], zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
        starts[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert starts == {i: len(x) for i, x in ids.items()}
    for pieces in places.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_secrets(spark, root):
    seen = set()
    for r in secrets.document_secrets(spark, root).collect():
        text = _texts()[r.doc_id] or ""
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, flags, group, least) in
                       enumerate(RULES) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least)
        base = [s for s in spans if s[1] < 3]
        assert r.spans == ",".join(s[2] for s in spans)
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in base).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in base) for k in range(3))
        seen |= {s[1] for s in spans}
    assert seen == set(range(len(RULES)))


def test_repeated_lines(spark, root):
    found = {r.doc_id: r for r in line_dedup.deduplicated_documents(spark, root).collect()}
    texts = _texts()
    passage = texts[5]  # held by the two texts that follow as well
    changed = {6: ("", 4), 7: ("Start here.\nthe end", 4)}
    assert {i: (r.text, r.removed_lines) for i, r in found.items() if i in changed} == changed
    assert found[5].text == passage
    assert all(found[i].text == text and found[i].removed_lines == 0 for i, text in texts.items() if i not in changed)


def test_near_duplicate_vectors(spark, root):
    usable = {i: np.array(v) for i, v in _vectors().items() if v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        x, y = usable[a], usable[b]
        return a != b and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.9

    groups = _components(usable, linked)
    expected = {i: (sum(linked(i, j) for j in usable) if i in usable else 0, groups.get(i, i)) for i in _vectors()}
    found = vector_dedup.near_duplicate_embeddings(spark, root).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_nearest_vectors(spark, root):
    usable = {i: np.array(v) for i, v in _vectors().items() if v and None not in v and np.isfinite(v).all() and any(v)}
    found = defaultdict(list)
    for r in neighbours.embedding_neighbours(spark, root).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(usable[r.query_id] @ usable[r.vec_id])
        found[r.query_id].append((r.rank, r.vec_id))
    for query in (i for i in usable if i % 20 == 0):
        nearest = sorted((-(usable[query] * v).sum(), i) for i, v in usable.items() if i != query)[:20]
        assert found.pop(query) == [(rank, i) for rank, (_, i) in enumerate(nearest, 1)]
    assert not found

"""Operators against brute-force versions, round trips and held-out accuracy."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorebook.llm import (language, line_dedup, mixing, neighbours, packing, secrets, simhash, token_counts, toxicity,
                           vector_dedup)
from tests.llm.rows import documents, fingerprint, odd_documents, sentence


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _tokenizer(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_whole_text_encoding(spark, data_dir):
    path, tokenizer = _tokenizer("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").limit(200)
    docs = docs.union(documents(spark, odd_documents()).select("doc_id", "text"))
    for row in docs.select("text", token_counts.token_count("text", path).alias("n")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def test_long_texts_are_cut_without_loss():
    text = sentence(random.Random(2), 5000)
    parts = list(token_counts.segments(text, 1000))
    assert len(parts) > 10 and "".join(parts) == text


def test_packing_round_trip(spark):
    path, tokenizer = _tokenizer("word_bpe_49k.json")
    rows = odd_documents()
    pieces = packing.pack(documents(spark, rows).repartition(3), path, length=64).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
        texts[p.doc_id][p.start] = p.ids
    for doc_id, text, *_ in rows:
        whole = np.frombuffer(b"".join(ids for _, ids in sorted(texts[doc_id].items())), "<u4").tolist()
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(sum(n for _, n in m) < 64 for m in sequences.values()) <= 1


def test_simhash_links_equal_brute_force(spark):
    rng = random.Random(3)
    base = sentence(rng, 150).split()
    texts = [" ".join(base[:k] + ["odd"] + base[k:]) for k in range(0, 150, 2)] + [sentence(rng, 9) for _ in range(40)]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts + [None, "", "A b C"])]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {i: fingerprint(r[1]) for i, r in enumerate(rows)}
    assert {i: r.simhash & (1 << 64) - 1 for i, r in found.items()} == prints
    component = dict.fromkeys(prints)
    for i in prints:
        if component[i] is None:
            component[i], queue = i, [i]
            while queue:
                a = queue.pop()
                for b in prints:
                    if component[b] is None and (prints[a] ^ prints[b]).bit_count() <= 4:
                        component[b] = i
                        queue.append(b)
    assert {i: r.component_id for i, r in found.items()} == component
    assert len(set(component.values())) < len(rows) - 10


def test_large_buckets_are_compared_in_chunks(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal(8) + 0.2 * rng.standard_normal((1300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(1) - 1
    counted = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((900, 12)) * rng.uniform(0.5, 2, (900, 1))
    vectors[600:700] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = defaultdict(list)
    near = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=20)
    for r in near.orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for q in range(0, 900, 20):
        scores = (vectors * vectors[q]).sum(1)
        expected = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert found[q] == expected


def test_secrets_equal_scan(spark, root):
    def scan(text):
        found = []
        for m in re.finditer(secrets.BASE_RULES[0].pattern, text, re.ASCII):
            if len(m[2]) >= 6:
                found.append((m.start(), 0, m.end()))
        for order, (pattern, least) in enumerate((("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24)), 1):
            found += [(m.start(), order, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        return sorted(found)

    made_up = ['é😀 API_KEY: "abc.def=1" secret=ab token=secret=abcdef', "AKIA" + "Q7" * 9 + " AKIAshort", "f" * 23 + " " + "0a" * 15,
               "passwd = x password='longer/1'" + "\ntoken:" * 3]  # none of these is a real credential
    docs = documents(spark, [(10**6 + i, t, None, None, None, None, None) for i, t in enumerate(made_up)]).select("doc_id", "text")
    docs = docs.union(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    for row in secrets.find_secrets(docs, secrets.BASE_RULES).join(docs, "doc_id").collect():
        assert [(s.start, s.order, s.end) for s in row.spans] == scan(row.text)


def test_secrets_of_rows_without_an_id(spark):
    made_up = ["password = abcdef1", "AKIA" + "Q7" * 9, "nothing here"]  # none of these is a real credential
    docs = documents(spark, [(None, t, None, None, None, None, None) for t in made_up])
    found = [[s.kind for s in r.spans] for r in secrets.find_secrets(docs).collect()]
    assert sorted(found) == [[], ["access"], ["assign"]]


def test_every_match_satisfies_its_trigram_query():
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]{16,}") == [frozenset({"aki", "kia"})]
    assert frozenset({"api", "pik", "ike", "key"}) in secrets.trigram_query("api_?key")


def test_line_dedup_keeps_first_and_leaves_no_long_run(spark):
    rng = random.Random(6)
    lines = [sentence(rng, rng.choice((3, 9, 30, 60))) for _ in range(120)]
    short = sentence(rng, 8)
    texts = ["\n".join(lines[a:a + n] + [short, ""]) for a, n in ((rng.randrange(100), rng.randrange(1, 12)) for _ in range(60))]
    docs = documents(spark, [(i, t, None, None, None, None, None) for i, t in enumerate(texts)])
    kept = {r.doc_id: r for r in line_dedup.without_repeated_runs(docs).collect()}
    assert {x for t in texts for x in t.split("\n")} == {x for r in kept.values() for x in r.text.split("\n")}
    seen = set()
    for i in sorted(kept):
        now = kept[i].text.split("\n")
        for a in range(len(now)):
            run, words = [], 0
            for line in now[a:]:
                run.append(line)
                words += len(line.split())
                if words >= 50:
                    assert "\n".join(run) not in seen
                    seen.add("\n".join(run))
                    break
    assert sum(r.text.split("\n").count(short) for r in kept.values()) > 1  # a short line alone may repeat


def test_line_dedup_cuts_whole_passage_after_a_short_quote(spark):
    rng, texts, quotes = random.Random(9), [], []
    for _ in range(40):
        passage = [sentence(rng, 10) for _ in range(6)]
        quotes.append("\n".join(passage[1:5]))
        texts.append("\n".join(passage))
    own = [sentence(rng, 10) for _ in texts]
    rows = quotes + texts + quotes + [f"{a}\n{b}" for a, b in zip(own, texts)]
    docs = documents(spark, [(i, t, None, None, None, None, None) for i, t in enumerate(rows)])
    kept = [r.text for r in line_dedup.without_repeated_runs(docs).orderBy("doc_id").collect()]
    assert kept[:40] == quotes and kept[80:] == [""] * 40 + own


def test_line_dedup_equals_cutting_every_later_window(spark):
    rng, least = random.Random(12), line_dedup.GRAM_WORDS
    lines = [sentence(rng, rng.choice((1, 4, 9, 24, 25, 40))) for _ in range(60)]
    texts = ["\n".join(rng.choice([x, x, ""]) for x in lines[a:a + n]) for a, n in
             ((rng.randrange(55), rng.randrange(1, 14)) for _ in range(80))]
    seen, expected, removed = set(), [], 0
    for text in texts:
        split = text.split("\n")
        places = [i for i, line in enumerate(split) if line.split()]
        cut = set()
        for a in range(len(places)):
            for b in range(a, len(places)):
                if sum(len(split[i].split()) for i in places[a:b + 1]) >= least:
                    run = tuple(split[i] for i in places[a:b + 1])
                    cut |= set(range(places[a], places[b] + 1)) if run in seen else set()
                    seen.add(run)
        expected.append("\n".join(line for i, line in enumerate(split) if i not in cut))
        removed += len(cut)
    docs = documents(spark, [(i, t, None, None, None, None, None) for i, t in enumerate(texts)])
    found = line_dedup.without_repeated_runs(docs).orderBy("doc_id").collect()
    # a text that is cut whole is left empty; blank lines between two cut runs may stay on their own
    assert [r.text.replace("\n", "") for r in found] == [t.replace("\n", "") for t in expected] and removed > 100


def test_source_targets(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 50), (None, 850), ("z", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    order = ["a", "b", "c", "z", None]
    weight = dict(zip(order, (3, 1, 2, 3, 1)))
    size, full, left = dict(sizes), {}, 3000.0
    while True:  # hand out by weight, fix what overflows, and share again
        open_ = [s for s in order if s not in full]
        level = (left - sum(full.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 2 * size[s]]
        if not over:
            break
        full |= {s: 2.0 * size[s] for s in over}
    assert got == pytest.approx(full | {s: level * weight[s] for s in open_})


@pytest.mark.parametrize("sizes, targets", [
    ((300, 100), (450, 150)), ((1000, 100, 100, 1000), (1450, 200, 200, 1450)),
])
def test_source_targets_with_ties(spark, sizes, targets):
    rows = spark.createDataFrame(list(zip("abcd", sizes)), "source string, source_size long")
    assert [r.target for r in mixing.source_targets(rows).orderBy("source").collect()] == pytest.approx(targets)


def test_mix_comes_near_targets(spark, root):
    rows = mixing.mixed_documents(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed_documents(spark, root).collect()))
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_language_accuracy_on_held_out_documents(spark, root):
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held = language.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.97


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    truth = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(truth, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    clean = [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.03 * len(clean)


def test_chain_marginals_equal_enumeration():
    rng, link = np.random.default_rng(7), (1.0, 0.3, 0.6, 2.0)
    lengths = np.array([3, 1, 5])
    own = rng.uniform(0.1, 4, 9)
    p, _, _ = toxicity.Chain(lengths).marginals(own, link)
    start = 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for state in range(1 << n):
            bits = [state >> k & 1 for k in range(n)]
            weight = np.prod([own[start + k] if b else 1 for k, b in enumerate(bits)])
            weight *= link[1] if bits[0] else link[0]
            for a, b in zip(bits, bits[1:]):
                weight *= link[2 * a + b]
            total += weight
            toxic += weight * np.array(bits)
        assert p[start:start + n] == pytest.approx(toxic / total)
        start += n


def test_blocks_out_of_reach_are_ruled_out():
    rng = np.random.default_rng(23)
    centres = 10 * np.eye(6)
    blocks = [c + 0.1 * rng.standard_normal((50, 6)) for c in centres]
    outlines = pd.concat([neighbours._outline(pd.DataFrame({"block": k, "vector": [v.tobytes() for v in b]}))
                          for k, b in enumerate(blocks)])
    asks = pd.DataFrame({"query_id": range(6), "query": [c.tobytes() for c in centres], "at_least": [95.0] * 5 + [-np.inf],
                         "part": 0})
    found = neighbours._within_reach(asks, outlines)
    assert list(zip(found["query_id"], found["block"])) == [(k, k) for k in range(5)] + [(5, k) for k in range(6)]

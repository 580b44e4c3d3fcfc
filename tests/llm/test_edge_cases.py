"""Every operator on odd rows, repeated rows, clashing column names and an empty table."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.llm import (language, line_dedup, mixing, neighbours, packing, samples, secrets, simhash, token_counts, toxicity,
                           vector_dedup)
from tests.llm.rows import CLASHING, documents, odd_documents, sentence

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _tokens(docs):
    return docs.select("doc_id", token_counts.token_count("text", os.path.join(TOKENIZERS, "byte_bpe_50k.json")))


def _languages(docs):
    return docs.select("doc_id", language.language("text", language.fit_language_model(docs)).alias("found"))


def _toxicity(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return docs.select("doc_id", toxicity.toxicity("text", toxicity.fit_toxicity_model(docs, labels)).alias("found"))


PER_ROW = {
    "tokens": _tokens, "language": _languages, "toxicity": _toxicity, "simhash": simhash.near_duplicates,
    "mixing": mixing.draw_copies, "secrets": secrets.find_secrets, "lines": line_dedup.without_repeated_runs,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(spark, name):
    rows = odd_documents()
    assert sorted(r.doc_id for r in PER_ROW[name](documents(spark, rows)).collect()) == [r[0] for r in rows]
    assert PER_ROW[name](documents(spark, [])).count() == 0


def test_repeated_rows_do_not_fail(spark):
    rows = odd_documents()[:8]
    for name, operator in PER_ROW.items():
        assert {r.doc_id for r in operator(documents(spark, rows + rows)).collect()} == {r[0] for r in rows}, name


def test_pipeline_on_odd_and_empty_tables(spark, scratch_dir):
    for name, rows in (("odd", odd_documents()), ("empty", [])):
        root = f"{scratch_dir}/{name}"
        docs = documents(spark, rows)
        docs.write.parquet(f"{root}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, root).columns == docs.columns
        packed = corpus_pipeline.run(spark, root).collect()
        assert bool(packed) == bool(rows)


def test_pipeline_stages_take_rows_with_repeated_and_null_ids(spark, scratch_dir):
    rng = random.Random(8)
    texts = ["\n".join(sentence(rng, 30) for _ in range(3)) for _ in range(5)]
    # made-up rows: one landed twice, two versions under one id, two without an id, one of them a copy
    rows = [(i, t, "en", "a", None, "b", "w") for i, t in
            ((1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[0]), (3, texts[4]))]
    documents(spark, rows).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    for docs in (spark.read.parquet(f"{scratch_dir}/documents.parquet"), documents(spark, rows)):
        kept = corpus_pipeline.remove_near_duplicates(spark, docs, scratch_dir).collect()
        assert sorted((r.doc_id or 9, r.text) for r in kept) == sorted(zip((1, 2, 2, 9, 3), texts))
        cut = corpus_pipeline.remove_repeated_lines(spark, docs, scratch_dir).collect()
        assert sorted((r.doc_id or 9, r.text) for r in cut) == sorted([*zip((1, 2, 2, 9, 3), texts), (1, ""), (9, "")])
        mixed = Counter((r.doc_id, r.text) for r in mixing.mix(docs, weights=(1,), share=2).collect())
        assert mixed == Counter({k: 2 * n for k, n in Counter((r[0], r[1]) for r in rows).items()})


def test_pipeline_keeps_unlabelled_documents(spark, scratch_dir):
    rows = [(i, t, None, "a", None, "b", "w") for i, t in enumerate(("Some plain words", None, "12 34 !!", "Другие слова"))]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, scratch_dir).collect()} == {0, 3}
    assert corpus_pipeline.run(spark, scratch_dir).count() > 0


def test_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(1, None, 0), (2, [0.0, 0.0], 0), (3, [float("nan"), 1.0], 0), (4, [None, 1.0], 0), (5, [1e-200, 0.0], 0),
            (6, [3.0, 0.1], 0), (7, [3.0, 0.1], 0), (8, [0.0, 1.0], 0), (9, [float("inf"), 1.0], 0)]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.n_links, r.component_id) for k, r in found.items() if r.n_links} == {5: (2, 5), 6: (2, 5), 7: (2, 5)}
    assert len(found) == 9 and found[8].kept and not found[7].kept
    near = neighbours.nearest_neighbours(spark.createDataFrame(rows, schema), every=2).collect()
    assert [(r.vec_id, r.rank) for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == 6] == [(7, 1), (8, 2), (5, 3)]
    empty = spark.createDataFrame([], schema)
    assert vector_dedup.near_duplicate_vectors(empty).count() == 0
    assert neighbours.nearest_neighbours(empty, every=2).count() == 0


def test_clashing_columns_stay_as_they_are(spark, scratch_dir):
    rows = odd_documents()
    docs = documents(spark, rows).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHING})
    docs.repartition(2).write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for operator in (line_dedup.without_repeated_runs, mixing.mix, *[
            lambda d, stage=stage: stage(spark, d, scratch_dir) for _, stage in corpus_pipeline.STAGES[:-1]]):
        found = operator(docs)
        assert found.columns[:len(docs.columns)] == docs.columns
        for row in found.collect():
            assert all(row[name] == f"{name}{row.doc_id}" for name in CLASHING)


def test_only_wanted_languages_stay(spark, scratch_dir):
    # invented languages, each with letters of its own, told apart by text; one held-out label is wrong
    rng, letters = random.Random(3), {"en": "abcdefg", "de": "hijklmn", "fr": "opqrstu", "es": "vwxyzab"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang, "a", None, "b", "w") for i, lang in enumerate(list(letters) * 40)]
    wrong = next(i for i, row in enumerate(rows) if row[2] == "de" and zlib.crc32(str(i).encode()) % 5 == 0)
    rows[wrong] = (wrong, sentence(rng, 40, letters["en"]), "de", "a", None, "b", "w")
    kept = corpus_pipeline.identify_language(spark, documents(spark, rows), scratch_dir).collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows if r[2] == "en"} | {wrong}
    both = corpus_pipeline.identify_language(spark, documents(spark, rows), scratch_dir, ("fr", "es")).collect()
    assert {r.doc_id for r in both} == {r[0] for r in rows if r[2] in ("fr", "es")}


def test_samples_are_of_the_wanted_size_at_any_scale(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("label"))
    docs = docs.unionByName(docs.where("doc_id = 8").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("n"))
    # as if each label had ten billion rows and a hundredth of them were wanted
    many = samples.class_sample(docs, "label", {"a": 10_000_000_000, "b": 10_000_000_000}, 100_000_000)
    assert 1000 < many.count() < 2200  # a hundredth of the 160,000 rows that are not held out
    few = samples.class_sample(docs, "label", samples.label_counts(docs, "label"), {"a": 500, "b": 0})
    picked = [r.doc_id for r in few.collect()]
    assert 350 < len(picked) < 650 and len(set(picked)) == len(picked) and all(i % 4 == 0 for i in picked)


def test_texts_without_spaces_are_not_remembered():
    counter = token_counts.PartCounter(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    words = packing.WordIds(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    for i in range(20):
        text = chr(0x4E00 + i) * 5000
        assert counter.count([text, "some words"])[0] == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert words.of(f"{text} short") == words.of(text) + words.of("short")
    assert set(map(len, counter.counts)) == {4, 6} and set(words) == {"short"}


def test_rows_without_an_id_leave_other_vectors_alone(spark):
    big = 2**60 + 1
    rows = [(None, [1.0, 0.0], 0), (big, [1.0, 0.0], 0), (big + 1, [1.0, 0.01], 0), (20, [0.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert found == {None: (0, None), big: (1, big), big + 1: (1, big), 20: (0, 20)}
    near = neighbours.nearest_neighbours(table, every=20).collect()
    assert [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == 20] == [big + 1, big]


def test_equal_vectors_count_each(spark):
    rng = random.Random(4)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, base[rng.randrange(12)] if i % 3 else base[0], 0) for i in range(400)]
    rows += [(i, [x + 0.01 for x in base[i % 12]], 0) for i in range(400, 440)] + rows[:5]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in rows[:440]])
    linked = unit @ unit.T >= 0.9
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.near_duplicate_vectors(table).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: r.n_links for r in found} == {i: int(n) - 1 for i, n in enumerate(linked.sum(1))}
    reach = np.linalg.matrix_power(linked.astype(float), 8) > 0
    assert {r.vec_id: r.component_id for r in found} == {i: int(row.argmax()) for i, row in enumerate(reach)}

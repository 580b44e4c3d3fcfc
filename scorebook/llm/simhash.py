"""Near-duplicate texts by 64-bit SimHash fingerprints within a bit distance.

The bits are cut into one more segment than bits may differ. Around that ring
some segment starts a chain whose first segment agrees, whose first two differ
in one bit at most, whose first three in two, and so on. Fingerprints therefore
meet on an agreeing segment with either half of the next one, and pairs leave as
soon as their chain exceeds its budget; the last step is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.blocks import in_blocks, linked_groups, whole_blocks
from scorebook.llm.components import connected_components
from scorebook.llm.storage import checkpointed, read

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_MASK = (1 << 64) - 1


def fingerprint_text(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes, both steps know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[:-(shingle_words - 1) or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start:start + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint_text(t.as_py() or "", shingle_words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return simhash(text)


def segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    """First bit and length of each of ``max_bits + 1`` segments of nearly equal length."""
    edges = [round(k * 64 / (max_bits + 1)) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << length) - 1))


def _buckets(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    bounds, value, keys = segment_bounds(max_bits), F.col("fingerprint"), []
    for k, (first, length) in enumerate(bounds):
        next_first, next_length = bounds[(k + 1) % len(bounds)]
        half = next_length // 2
        for part, (a, n) in enumerate(((next_first, half), (next_first + half, next_length - half))):
            keys.append(F.lit((2 * k + part) << 56).bitwiseOR(F.shiftleft(_bits(value, first, length), 28))
                        .bitwiseOR(_bits(value, a, n)))
    return fingerprints.select("id", "fingerprint", F.explode(F.array(*keys)).alias("bucket"))


def _link_blocks(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    masks = np.array([((1 << n) - 1) << a & _MASK for a, n in segment_bounds(max_bits)], np.uint64)
    for frame, block in whole_blocks(batches):
        value = frame["fingerprint"].to_numpy().view(np.uint64)
        start = (frame["bucket"].to_numpy() >> 57).astype(np.int64)
        found_i, found_j = [], []
        for step in range(1, len(frame)):
            i = np.flatnonzero(block[step:] == block[:-step])
            if not len(i):
                break
            differ, spent = value[i] ^ value[i + step], np.zeros(len(i), np.int64)
            for budget in range(len(masks)):
                spent = spent + np.bitwise_count(differ & masks[(start[i] + budget) % len(masks)])
                within = spent <= budget
                i, differ, spent = i[within], differ[within], spent[within]
            found_i.append(i)
            found_j.append(i + step)
        if found_i:
            ids = frame["id"].to_numpy()
            root = ids[linked_groups(len(ids), np.concatenate(found_i), np.concatenate(found_j))]
            yield pd.DataFrame({"a": ids, "b": root})[ids != root]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) for ``docs`` (doc_id, text).

    Documents link when their fingerprints differ in ``max_bits`` bits or fewer;
    a component is named by the smallest doc_id reachable through links. Texts
    without words (null ones too) share fingerprint 0. Equal fingerprints are
    compared once, so copies cost nothing further. ``max_bits`` is 1 to 30.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = in_blocks(_buckets(groups, max_bits)).mapInPandas(
        partial(_link_blocks, max_bits=max_bits), "a long, b long")
    component = connected_components(links)
    named = (groups.join(component, groups["id"] == component["node"], "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", F.col("fingerprint").alias("simhash"), "component_id")


def near_duplicate_documents(spark, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate component of every document."""
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return near_duplicates(read(spark, root, "documents")).select(
        "doc_id", digits.alias("fingerprint"), "component_id")

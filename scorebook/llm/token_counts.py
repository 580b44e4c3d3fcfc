"""Token counts of whole texts with a byte-level BPE tokenizer.

Only lengths leave the Arrow function. Texts are cut before a space that a word
character follows: the tokenizer's split pattern always starts a new piece
there, so counts of the parts add up to the count of the whole. Parts are
gathered into batches of about equal bytes and each distinct part of a batch is
encoded once; counts of short parts seen before are remembered, up to a bound.
"""

from __future__ import annotations

import os
import re
from collections import ChainMap
from collections.abc import Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from scorebook.llm.storage import read

BATCH_BYTES = 4 << 20
REMEMBERED_PARTS = 500_000
_LONGEST_REMEMBERED = 64
TOKEN_LIMIT = 1024

_BOUNDARY = re.compile(r" (?=\w)")


class PartCounter:
    """Counts tokens of texts by the counts of their parts."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.counts: dict[str, int] = {}

    def of(self, parts: set[str]) -> Mapping[str, int]:
        """Counts of the parts, those that were not remembered encoded now."""
        if len(self.counts) + len(parts) > REMEMBERED_PARTS:
            self.counts.clear()
        new, long = [p for p in parts if p not in self.counts], {}
        for start in range(0, len(new), 10_000):
            some = new[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for part, ids in zip(some, encoded):
                # where a script has no spaces, whole texts are parts
                (self.counts if len(part) <= _LONGEST_REMEMBERED else long)[part] = len(ids)
        return ChainMap(long, self.counts) if long else self.counts

    def count(self, segments: list[str]) -> list[int]:
        split = [_parts(s) for s in segments]
        counts = self.of({p for parts in split for p in parts})
        return [sum(map(counts.__getitem__, parts)) for parts in split]


def _parts(text: str) -> list[str]:
    """The text cut before each space that precedes a word character; the parts spell the text."""
    cut = _BOUNDARY.split(text)
    return cut[:1] + [" " + p for p in cut[1:]]


def segments(text: str, limit: int = BATCH_BYTES // 4):
    """Pieces of a long text of about ``limit`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > limit:
        boundary = _BOUNDARY.search(text, start + limit)
        if boundary is None:
            break
        yield text[start:boundary.start()]
        start = boundary.start()
    yield text[start:]


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> PartCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PartCounter(tokenizer_file)


def _count_array(texts, counter: PartCounter) -> list[int]:
    totals = [0] * len(texts)
    rows, batch, size = [], [], 0
    for row, text in enumerate(texts):
        for segment in segments(text.as_py() or ""):
            rows.append(row)
            batch.append(segment)
            size += len(segment)
            if size >= BATCH_BYTES:
                for r, n in zip(rows, counter.count(batch)):
                    totals[r] += n
                rows, batch, size = [], [], 0
    for r, n in zip(rows, counter.count(batch)):
        totals[r] += n
    return totals


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each text, without added special tokens; a null text counts as empty."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_count_array(texts, _counter(tokenizer_file)), pa.int64())

    return count(text)


def document_token_counts(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT`` tokens.

    Empty and null texts have 0 bytes and 0 tokens; repeated rows are counted each.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, root, "documents")
    n_tokens = F.col("n_tokens")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count("text", file).alias("n_tokens"))
            .withColumn("over_limit", n_tokens > TOKEN_LIMIT))

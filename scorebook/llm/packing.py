"""Packing of tokenised documents into fixed-length training sequences.

Each task packs its documents online with bounded memory: a fixed number of
sequences stays open, a document goes to the open one it fits best, and when it
fits none, the fullest is topped up with the head of the document and closed. A
task ends with at most one unfinished sequence; those leftovers are merged in
groups, so only one sequence per ``MERGED_TASKS`` tasks can be left with padding.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from scorebook.llm.storage import read, written

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 64
MERGED_TASKS = 256
END_TOKEN = 2
REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 64

PIECES = ("doc_id long, start long, doc_tokens long, sequence_id long, offset long, "
          "ids binary, task int, unfinished boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                    ("task", pa.int32()), ("unfinished", pa.bool_())])
_BATCH_BYTES = 16 << 20
_ID = 4  # bytes of one token id

# Letters whose lower case is one letter and which composed normalisation leaves alone.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]?)")


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) of words between spaces, encoded on first use.

    For tokenizers that drop white space, so that a text's ids are those of its
    words in order. Plain words go straight to the vocabulary's merge model;
    anything else takes the tokenizer's full path. Holds a bounded number of words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes_as_letters = {ord(c): as_letters(c)[0][0] for c in map(chr, range(0xC0, 0x100))}
        self.marks = {m: self._full(m) for m in ".,:;!?"} | {"": b""}

    def _full(self, word: str) -> bytes:
        return _pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            letters = plain[1].lower().translate(self.bytes_as_letters)
            ids = _pack([t.id for t in self.model.tokenize(letters)]) + self.marks[plain[2]]
        else:
            ids = self._full(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:  # a text without spaces is one word
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer_file)


class Packer:
    """Best-fit packing into a fixed number of open sequences; a piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, length: int, open_limit: int):
        self.length, self.open_limit = length, open_limit
        self.open: list[list] = []  # [free tokens, pieces]

    def add(self, piece):
        """Place one piece, cutting it where needed; yields the sequences this closes."""
        doc_id, start, total, ids = piece
        while len(ids) >= self.length * _ID:
            yield [(doc_id, start, total, ids[:self.length * _ID])]
            start, ids = start + self.length, ids[self.length * _ID:]
        while ids:
            n = len(ids) // _ID
            fitting = [s for s in self.open if s[0] >= n]
            if not fitting and len(self.open) < self.open_limit:
                self.open.append([self.length, []])
                fitting = self.open[-1:]
            # the best fit, or else the fullest, which takes the head of the piece
            chosen = min(fitting or self.open, key=lambda s: s[0])
            taken = min(n, chosen[0])
            chosen[1].append((doc_id, start, total, ids[:taken * _ID]))
            chosen[0] -= taken
            start, ids = start + taken, ids[taken * _ID:]
            if not chosen[0]:
                self.open.remove(chosen)
                yield chosen[1]

    def finish(self):
        """Merge the open sequences; yields the full ones and returns the pieces of the last, if any."""
        merged = Packer(self.length, 1)
        for _, pieces in sorted(self.open, key=lambda s: s[0]):
            for piece in pieces:
                yield from merged.add(piece)
        self.open = []
        return merged.open[0][1] if merged.open else []


def _rows(pieces, sequence_id: int, task: int, unfinished: bool = False):
    offset = 0
    for doc_id, start, total, ids in pieces:
        yield doc_id, start, total, sequence_id, offset, ids, task, unfinished
        offset += len(ids) // _ID


def _batches(rows):
    """Arrow batches of bounded size from tuples."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[5]) + 50
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _ARROW.types)], schema=_ARROW)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _ARROW.types)], schema=_ARROW)


def _pack_task(batches, tokenizer_file: str, length: int, end_token: int):
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    words, packer, end = _word_ids(tokenizer_file), Packer(length, OPEN_SEQUENCES), _pack([end_token])

    def rows():
        sequence_id = task << 32
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                for sequence in packer.add((doc_id, 0, len(ids) // _ID, ids)):
                    yield from _rows(sequence, sequence_id, task)
                    sequence_id += 1
        rest = packer.finish()
        while True:
            try:
                yield from _rows(next(rest), sequence_id, task)
                sequence_id += 1
            except StopIteration as done:
                yield from _rows(done.value, sequence_id, task, unfinished=True)
                return

    yield from _batches(rows())


def _merge_leftovers(table: pa.Table, length: int) -> pa.Table:
    """Join unfinished sequences of several tasks under their own sequence ids; joining never makes more of them."""
    table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    names = sorted(set(table["sequence_id"].to_pylist()))
    packer, out = Packer(length, 1), []
    for row in table.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
        out += packer.add(tuple(row.values()))
    out += [pieces for _, pieces in packer.open]
    rows = [r for name, pieces in zip(names, out) for r in _rows(pieces, name, 0)]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def pack(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its first
    token within the document), ``doc_tokens``, ``sequence_id``, ``offset`` (its
    place in the sequence) and ``ids`` (4 bytes a token, little-endian). Every
    document ends with ``end_token``, so an empty or null text is one token.
    Repeated rows are packed each; an empty table gives no rows.
    """
    packed = written(docs.select("doc_id", "text").mapInArrow(
        partial(_pack_task, tokenizer_file=tokenizer_file, length=length, end_token=end_token), PIECES), "packed")

    def merge(table: pa.Table) -> pa.Table:
        return _merge_leftovers(table, length)

    merged = (packed.where("unfinished").groupBy(F.floor(F.col("task") / MERGED_TASKS))
              .applyInArrow(merge, PIECES))
    return packed.where("not unfinished").unionByName(merged).drop("task", "unfinished")


def packed_documents(spark, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each token of each document lies in the packed sequences, with a checksum per piece."""
    return piece_digests(read(spark, root, "documents"), tokenizer_file)


def piece_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``pack`` with each piece's ids replaced by their number and CRC-32."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, file).select(
        "doc_id", "start", (F.octet_length("ids") / _ID).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

"""Web pages as WARC archives whose records are compressed one by one with a shared dictionary.

A Zstandard dictionary is built from a sample of the records. Every archive starts
with a skippable frame that holds it, so an archive can be read on its own, and
each record is a frame of its own. Pages with equal payloads are archived once;
the others revisit that record and hold no payload.

Spark's text writer puts the frames into files, so archives are committed like any
other output, on any storage that Spark writes to. The "line separator" between
the frames is an empty skippable frame, which decompressors pass over. Each part
file of the output folder is one archive.
"""

from __future__ import annotations

import datetime
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorebook.llm.storage import read, with_row_place, written
from scorebook.session import shared_root

LEAST_SHARED_BYTES = 100
DICTIONARY_BYTES = 112_640
# records that the dictionary learns from, and bytes of each payload, from a random place in longer ones
SAMPLE_RECORDS = 2_000
SAMPLE_BYTES = 8_192

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
_BETWEEN_FRAMES = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_END = b"\r\n\r\n"
_READ_AT_ONCE = 1 << 16
_WRITE_AT_ONCE = 1 << 20

_RECORD_FIELDS = ("record_id", "url", "digest", "size", "refers_to", "payload")
ARCHIVED_PAGE = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
                 "refers_to long, payload binary")


def _record(record_id: str, url: str | None, digest: str, size: int, refers_to: str | None, payload: bytes,
            date: str) -> bytes:
    """One WARC record; a revisit keeps the page's HTTP header, so its payload's size stays known."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + _END
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or record_id, safe='%/:=&?~#+!$,;@()*[]')}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + block + _END


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_id(record_id: str | None) -> int | None:
    """The page id that a record id ``<urn:page:ID:...>`` names."""
    number = record_id.split(":")[2] if record_id else ""
    return int(number) if number else None


def _parsed(record: bytes, with_payload: bool) -> tuple:
    """A record as a row of ``ARCHIVED_PAGE``; sizes and digests of responses are taken from the payload itself."""
    head, block = record.split(_END, 1)
    warc = _fields(head)
    http, payload = block[:int(warc["Content-Length"])].split(_END, 1)
    refers_to = warc.get("WARC-Refers-To")
    if refers_to:
        size, digest = int(_fields(http)["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (_page_id(warc["WARC-Record-ID"]), warc["WARC-Type"], warc["WARC-Target-URI"], size, digest,
            _page_id(refers_to), payload if with_payload and not refers_to else None)


def archived_records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, decompressed with the dictionary in its first frame, if it has one."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic in _SKIPPABLE:
            if magic == _DICTIONARY_MAGIC and at == 0:
                dictionary = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            some = view[at:at + _READ_AT_ONCE]
            if not some:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(some))
            at += len(some) - len(frame.unused_data)
        yield b"".join(parts)


@lru_cache(maxsize=2)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(dict_data=data, write_checksum=True)


def _compressed(dictionary: bytes, date: str):
    """Arrow function from record fields to the frames of one archive, the dictionary's first."""

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = [struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        held, archived = 0, False
        for batch in batches:
            for row in zip(*[batch.column(name) for name in _RECORD_FIELDS]):
                some.append(_compressor(dictionary).compress(_record(*[v.as_py() for v in row], date)))
                held, archived = held + len(some[-1]), True
                if held >= _WRITE_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])
                    some, held = [], 0
        if archived and some:
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])

    return frames


def _payload() -> Column:
    return F.coalesce(F.col("row.html").cast("binary"), F.lit(b""))


def _record_id() -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col("row.page_id").cast("string"), F.lit("")), F.lit(":"),
                    F.lower(F.hex("file")), F.lit("-"), F.col("place"))


def _dictionary(rows: DataFrame, payloads: int, date: str) -> bytes:
    """A dictionary built from about ``SAMPLE_RECORDS`` of the ``payloads`` different payloads, picked by digest.

    It is empty if they are too few or too short for one.
    """
    digest, length = F.sha2(_payload(), 256), F.octet_length(_payload())
    spread = F.pmod(F.xxhash64("place"), F.greatest(length - SAMPLE_BYTES + 1, F.lit(1)))
    share = int(min(1.0, SAMPLE_RECORDS / max(1, payloads)) * (1 << 62))
    record = F.struct(_record_id().alias("record_id"), F.col("row.url").alias("url"), length.alias("size"),
                      F.substring(_payload(), (spread + 1).cast("int"), F.lit(SAMPLE_BYTES)).alias("payload"))
    sample = (rows.select(digest.alias("digest"), record.alias("record"))
              .where(F.pmod(F.xxhash64("digest"), F.lit(1 << 62)) <= share)
              .groupBy("digest").agg(F.min("record").alias("record")).orderBy("digest").collect())
    samples = [_record(r.record.record_id, r.record.url, r.digest, r.record["size"], None, bytes(r.record.payload), date)
               for r in sample]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _revisits(facts: DataFrame) -> DataFrame:
    """(file, place, refers_to) of the pages whose payload another record holds.

    ``facts`` is a narrow table, so texts stay where they are. A payload that many
    pages share is one row on one side of the join, so its pages can spread over tasks.
    """
    by_id = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    shared = (facts.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min(by_id).alias("_first"), F.count(F.lit(1)).alias("_pages")).where("_pages > 1")
              .select("digest", F.col("_first.record_id").alias("refers_to")))
    return (facts.join(shared, "digest").where(F.col("record_id") != F.col("refers_to"))
            .select("file", "place", "refers_to"))


def write_archives(pages: DataFrame, path: str, archived_at: datetime.datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives below ``path``, a new folder.

    The payload is ``html`` in UTF-8, empty if null. Of pages with equal payloads of
    ``LEAST_SHARED_BYTES`` or more the one with the smallest page_id (null last) is a
    response and the others revisit it; smaller payloads are archived each time. Rows
    that repeat, ids included, have records of their own. A null url is replaced by the
    record's id. Other columns are left out. No rows give no records.
    """
    date = (archived_at or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_row_place(pages)
    facts = written(rows.select("file", "place", F.col("row.page_id").alias("page_id"), _record_id().alias("record_id"),
                                F.sha2(_payload(), 256).alias("digest"), F.octet_length(_payload()).alias("size")), "payload-digests")
    dictionary = _dictionary(rows, facts.agg(F.approx_count_distinct("digest")).first()[0], date)
    # stored first, so that Spark knows its size and need not shuffle the pages for a few revisits
    revisits = written(_revisits(facts), "revisits")
    records = (rows.join(revisits, ["file", "place"], "left")
               .select(_record_id().alias("record_id"), F.col("row.url").alias("url"), F.sha2(_payload(), 256).alias("digest"),
                       F.octet_length(_payload()).alias("size"), "refers_to",
                       F.when(F.col("refers_to").isNull(), _payload()).otherwise(F.lit(b"")).alias("payload")))
    frames = records.mapInArrow(_compressed(dictionary, date), "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", _BETWEEN_FRAMES)
     .option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row (``ARCHIVED_PAGE``) per record of the archives below ``path``.

    Revisits have the size and digest of the payload they share and ``refers_to``,
    the page that holds it. ``payloads=False`` leaves payloads in the Python workers.
    """
    names = [field.split()[0] for field in ARCHIVED_PAGE.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                found, size = [], 0
                for record in archived_records(archive.as_py()):
                    found.append(_parsed(record, payloads))
                    size += len(record) if payloads else 1
                    if size >= 8 << 20 or len(found) == 10_000:
                        yield _batch(found)
                        found, size = [], 0
                yield _batch(found)

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, ARCHIVED_PAGE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as the archives hold it, after writing all pages and reading the archives back."""
    path = f"{shared_root(spark)}/scorebook/llm/warc-{uuid.uuid4().hex}"
    write_archives(read(spark, root, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

"""Web archives: every page comes back whole, and equal payloads are archived once. All pages are made up."""

import glob
import hashlib
import random

import zstandard

from scorebook.llm import warc
from tests.llm.rows import sentence

SCHEMA = "page_id long, url string, html string, refers_to string, file string, payload int"


def odd_pages():
    """Equal long and short payloads, nulls, rows that repeat, a line break in a url and a very long page."""
    rng = random.Random(4)
    copy, short, long = sentence(rng, 60), "short", "é\r\n\r\n" * 200_000
    rows = [(9, "http://a.example/é x", copy), (4, "http://b.example/", copy), (4, "http://b.example/", copy),
            (5, None, copy), (None, "http://c.example/\r\nWARC-Type: x", copy), (6, "u", short), (7, "u", short),
            (8, "u", None), (10, "u", ""), (11, "u", long), (12, None, long)]
    return [(*row, "x", "y", 1) for row in rows]


def expected(rows):
    pages = sorted(((r[0] is None, r[0] or 0, (r[2] or "").encode()) for r in rows))
    first, found = {}, []
    for no_id, page_id, payload in pages:
        digest = hashlib.sha256(payload).hexdigest()
        shared = digest in first and len(payload) >= 100
        found.append((None if no_id else page_id, len(payload), digest, "revisit" if shared else "response",
                      first[digest] if shared else None))
        first.setdefault(digest, None if no_id else page_id)
    return sorted(found, key=str)


def test_every_page_comes_back(spark, scratch_dir):
    rows = odd_pages()
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    warc.write_archives(pages, f"{scratch_dir}/archives")
    back = warc.read_archives(spark, f"{scratch_dir}/archives").collect()
    assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back],
                  key=str) == expected(rows)
    texts = {hashlib.sha256((r[2] or "").encode()).hexdigest(): (r[2] or "").encode() for r in rows}
    assert all(r.payload is None if r.record_type == "revisit" else bytes(r.payload) == texts[r.payload_digest] for r in back)
    assert {r.url for r in back if r.page_id == 9} == {"http://a.example/%C3%A9%20x"}


def test_archives_stand_alone_and_carry_their_dictionary(spark, scratch_dir):
    rng = random.Random(5)
    frame = "<html><head><title>{}</title><style>p {{ margin: 0 }}</style></head><body><p>{}</p></body></html>"
    rows = [(i, f"http://a.example/{i}", frame.format(sentence(rng, 4), sentence(rng, 40))) for i in range(600)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2).write.parquet(f"{scratch_dir}/pages.parquet")
    warc.write_archives(spark.read.parquet(f"{scratch_dir}/pages.parquet"), f"{scratch_dir}/archives")
    ids, with_dictionary, alone = [], 0, 0
    for name in glob.glob(f"{scratch_dir}/archives/part-*"):
        with open(name, "rb") as archive:
            content = archive.read()
        assert content[:4] == b"\x5d\x2a\x4d\x18"
        with_dictionary += len(content) - 8 - int.from_bytes(content[4:8], "little")
        for record in warc.archived_records(content):
            assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            ids.append(warc._parsed(record, False)[0])
            alone += len(zstandard.compress(record))
    assert sorted(ids) == list(range(600))
    assert with_dictionary < 0.8 * alone
    found = warc.archived_pages(spark, scratch_dir)
    assert found.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted((tuple(r)[:5] for r in found.collect()), key=str) == expected(rows)


def test_no_pages(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/archives")
    assert warc.read_archives(spark, f"{scratch_dir}/archives").count() == 0

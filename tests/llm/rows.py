"""Small document tables for the tests. All texts, secrets included, are made up."""

from __future__ import annotations

import random
import re

import xxhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, words string"
# names that operators might use for columns of their own
CLASHING = ("_row", "row", "_copies", "copies", "copy", "_runs", "runs", "_kept", "kept", "key", "file", "place", "content")


def sentence(rng: random.Random, n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Nulls in every column but the id, empty, blank and very long texts, and copies."""
    rng = random.Random(1)
    passage = "\n".join(sentence(rng, 20) for _ in range(4))
    texts = [None, "", " \n\t ", "Only. 'words' don't  stop\xa0here", "token = abcdef123", passage,
             passage, f"Start here.\n{passage}\nthe end", sentence(rng, 30_000), "12 34 !!", "é" * 9000,
             "x<|endoftext|>y", "Ünder, İstanbul Σ", sentence(rng, 60)]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None, "b", "w") for i, t in enumerate(texts)]
    return rows


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def fingerprint(text: str | None, n: int = 4) -> int:
    """SimHash of a text, bit by bit."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

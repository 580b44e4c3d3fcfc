"""Held-out split and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5
# characters of a text that a model learns from, taken from some place in it if it is longer
TRAINING_CHARS = 50_000
_HASHES = 1 << 62


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def label_counts(docs: DataFrame, label: str) -> dict:
    """Learnable rows of each non-null label."""
    known = docs.where(~held_out() & F.col(label).isNotNull())
    return {r[label]: r["count"] for r in known.groupBy(label).count().collect()}


def class_sample(docs: DataFrame, label: str, counts: dict, per_class: int | dict, by: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """About ``per_class`` learnable rows of each label, or all rows of a rarer one.

    ``per_class`` is one number, or a number for each label to be learnt; ``counts``
    are those of ``label_counts``. Rows are picked by a hash of the columns ``by``,
    so reruns pick the same ones, and rows alike in them are picked once, however
    many there are.
    """
    share = F.lit(-1).cast("long")
    for value, n in counts.items():
        wanted = per_class.get(value, 0) if isinstance(per_class, dict) else per_class
        share = F.when(F.col(label) == F.lit(value), F.lit(_HASHES * min(wanted, n) // n - 1).cast("long")).otherwise(share)
    return (docs.where(~held_out()).withColumn("_pick", F.pmod(F.xxhash64(*by), F.lit(_HASHES)))
            .where(F.col("_pick") <= share).dropDuplicates(["_pick"]).drop("_pick"))


def training_piece(text: str) -> Column:
    """The text, or ``TRAINING_CHARS`` characters from a place that depends on its content."""
    start = F.pmod(F.xxhash64(text), F.greatest(F.char_length(text) - TRAINING_CHARS + 1, F.lit(1)))
    return F.substring(F.col(text), (start + 1).cast("int"), F.lit(TRAINING_CHARS))

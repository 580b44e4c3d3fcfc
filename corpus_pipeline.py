"""A training corpus from raw documents: one language, no repeats, mixed to weights, packed.

Every stage takes (spark, docs, sf_dir) and all that its predecessor kept. All
but the last return the columns of ``documents``; the last returns the packed
pieces. Between stages the documents are written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.llm import language, line_dedup, mixing, packing, simhash
from scorebook.llm.storage import read, with_row_key, written


#: Languages that the corpus is to hold, as ``documents.lang`` names them.
LANGUAGES = ("en",)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str,
                      wanted: Sequence[str] = LANGUAGES) -> DataFrame:
    """Keep the documents whose text is in one of the ``wanted`` languages, whatever their label says.

    Null texts and texts without a letter go. Without labels to learn from, no
    language can be told from another, and every text with letters stays.
    """
    model = language.fit_language_model(docs)
    if model is None:
        return docs.where(language.has_letters("text"))
    return docs.where(language.language("text", model)["lang_pred"].isin(*wanted))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds; every document stays."""
    return line_dedup.without_repeated_runs(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(
        *docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, one without an id only if all are."""
    keyed = with_row_key(docs).select("row", F.xxhash64("_row").alias("key"))
    groups = (simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
              .select(F.col("doc_id").alias("key"), "component_id"))
    first = (keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key"))
    return keyed.join(first, "key", "left_semi").select(*[F.col(f"row.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.piece_digests(docs)


STAGES = [
    ("language", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents, ordered by size, are
laid end to end, each as long as its expected number of copies; with one random
offset for the source, a document is emitted once for every whole number inside
its stretch. So every stretch of sizes gets its share and totals land close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.llm.storage import read, with_row_key, written
from scorebook.operators.sequence import number_rows

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 11


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size): one row a source.

    Sources in code-point order, null last, take ``weights`` in turn. They divide
    ``share`` of all words; none gets more than ``most_copies`` times its own,
    and what it cannot take goes to the others by weight. Filling sources in the
    order in which they reach that limit gives the level at which this settles.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_copies))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("full_at", "source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # levels only fall after the row that settles, so it has the highest, ties in full_at or not
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (limits.withColumn("level", level).withColumn("settled", settled)
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("settled") * F.col("weight"), "limit")).alias("target")))


def draw_copies(docs: DataFrame, also: Sequence[str] = (), **options) -> DataFrame:
    """How often each document enters the mix: doc_id, source, size, source_size, target, copies.

    ``docs`` needs doc_id, text and source. Null texts and sources without words
    are drawn zero times; a null source is a source. Reruns draw the same. Columns
    named in ``also`` order rows that share size and doc_id, and are returned too.
    """
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"), *also)
    # ties in size are broken by a hash, so ids that follow some order don't matter
    # stored first: numbering reads its input twice, and texts need counting once only
    placed = number_rows(written(sizes, "sizes"), [F.col("source"), F.col("size"), F.xxhash64("doc_id", F.lit(SEED)), F.col("doc_id"), *also],
                         name="place", start=0)
    per_source = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first"))
    targets = source_targets(per_source.select("source", "source_size"), **options)
    rates = (targets.alias("t").join(per_source.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
             .select(F.col("t.source").alias("_source"), "t.source_size", "t.target", "s.first",
                     F.when(F.col("t.source_size") > 0, F.col("t.target") / F.col("t.source_size"))
                     .otherwise(0.0).alias("rate"),
                     (F.pmod(F.xxhash64("t.source", F.lit(SEED)), F.lit(1 << 20)) / float(1 << 20)).alias("shift")))
    place, rate = F.col("place") - F.col("first"), F.col("rate")
    copies = F.floor((place + 1) * rate + F.col("shift")) - F.floor(place * rate + F.col("shift"))
    return (placed.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"), *also))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every row of ``docs`` as often as drawn, with its columns.

    Each row is drawn on its own, also if its doc_id is null or another row has it.
    """
    keyed = with_row_key(docs)
    named = keyed.select("row.doc_id", "row.source", "row.text", F.xxhash64("row.text").alias("content"), "_row")
    drawn = draw_copies(named, also=("content", "_row"), **options).where("copies > 0").select("_row", "copies")
    return (keyed.join(drawn, "_row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(f"row.`{c}`") for c in docs.columns]))


def mixed_documents(spark, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside the size and target of its source."""
    return draw_copies(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")

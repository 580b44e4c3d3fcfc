"""Removal of runs of lines that an earlier document, or the same one, already holds.

A window is the shortest run of lines from a line onwards, or up to a line, that
has ``GRAM_WORDS`` words. Its fingerprint is its smallest line hash, so runs that
share a window share a fingerprint, and neighbouring windows mostly have the same
one. Only windows whose fingerprint occurs at two places or more are compared whole;
all but the first occurrence of a window are cut, and windows that touch or overlap
extend a match in both directions. Each line of a repeated run of ``GRAM_WORDS`` or
more words lies in a window within that run, so the whole run goes, whichever
documents hold parts of it. The first occurrence of every line stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from scorebook.llm.storage import read, with_row_key, written

GRAM_WORDS = 25


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with words: number within its text, place among such lines, hash, words, words before and up to it."""
    split = F.transform(F.split("text", "\n", -1), lambda line, number: F.struct(
        number.alias("line"), F.xxhash64(F.trim(line)).alias("hash"),
        F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    placed = docs.select("_row", "doc_id", F.posexplode(F.filter(split, lambda line: line["words"] > 0)).alias("place", "_line"))
    so_far = Window.partitionBy("_row").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.select("_row", "doc_id", "place", "_line.*").withColumn("end", F.sum("words").over(so_far))
            .withColumn("before", F.col("end") - F.col("words")))


def _windows(lines: DataFrame) -> DataFrame:
    """(_row, doc_id, fingerprint, at, gram, first, last, first_line, last_line) of every window.

    ``fingerprint`` is the smallest line hash of the window and ``at`` the place of the
    line that has it; ``gram`` is a hash of the whole window; first and last are places.
    """
    ahead = Window.partitionBy("_row").orderBy("before").rangeBetween(Window.currentRow, GRAM_WORDS - 1)
    behind = Window.partitionBy("_row").orderBy("end").rangeBetween(-(GRAM_WORDS - 1), Window.currentRow)

    def window(over, first, last, first_line, last_line):
        least = F.min(F.struct("hash", "place")).over(over)
        return F.struct(least["hash"].alias("fingerprint"), least["place"].alias("at"),
                        F.xxhash64(F.collect_list("hash").over(over)).alias("gram"), first.alias("first"), last.alias("last"),
                        first_line.alias("first_line"), last_line.alias("last_line"))

    place, line = F.col("place"), F.col("line")
    found = (lines.withColumn("onwards", window(ahead, place, F.max("place").over(ahead), line, F.max("line").over(ahead)))
             .withColumn("words_onwards", F.sum("words").over(ahead))
             .withColumn("up_to", window(behind, F.min("place").over(behind), place, F.min("line").over(behind), line))
             .withColumn("words_up_to", F.sum("words").over(behind)))
    # a window up to a line that is long enough only with this line is also one from its first line onwards
    windows = F.array_compact(F.array(F.when(F.col("words_onwards") >= GRAM_WORDS, F.col("onwards")),
                                      F.when(F.col("words_up_to") - F.col("words") >= GRAM_WORDS, F.col("up_to"))))
    return found.select("_row", "doc_id", F.explode(windows).alias("_window")).select("_row", "doc_id", "_window.*")


def _matched(windows: DataFrame) -> DataFrame:
    """The windows whose fingerprint is also that of another place."""
    at = F.struct("_row", "at")
    shared = windows.groupBy("fingerprint").agg(F.min(at).alias("one"), F.max(at).alias("other")).where("one <> other")
    # stored first, so that Spark knows its size and can broadcast a small one
    return windows.join(written(shared.select("fingerprint"), "fingerprints"), "fingerprint", "left_semi")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(_row, first_line, last_line) of every repeated run, lines counted from 0.

    ``docs`` needs _row, doc_id and text. Order among documents is by ``doc_id``,
    null last, and then by ``_row``.
    """
    grams = _matched(written(_windows(_lines(docs)), "windows"))
    at = F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "first")
    earliest = (grams.groupBy("gram").agg(F.min(at).alias("earliest"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("gram", "earliest"))
    repeated = grams.join(earliest, "gram").where(at > F.col("earliest")).select(
        "_row", "first", "last", "first_line", "last_line")
    by_place = Window.partitionBy("_row").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (repeated.withColumn("starts", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("_row", "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("run"))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs cut from ``text``, and ``removed_lines``.

    Every row stays, if need be with an empty text; null texts stay null. Runs of
    ``GRAM_WORDS`` or more words in whole lines always go, shorter ones never do,
    however long the text. Each row is a document, also if its doc_id is null or
    another row has it. Other columns are kept as they are (``removed_lines`` is replaced).
    """
    keyed = with_row_key(docs)
    runs = (repeated_runs(keyed.select("_row", "row.doc_id", "row.text")).groupBy("_row")
            .agg(F.collect_set(F.struct("first_line", "last_line")).alias("runs")))
    text = F.split("row.text", "\n", -1)
    stays = F.filter(text, lambda line, number: ~F.exists("runs", lambda run: number.between(run["first_line"], run["last_line"])))
    cut = keyed.join(runs, "_row", "left").withColumn("kept", F.when(F.col("runs").isNotNull(), stays))
    removed = F.coalesce(F.size(text) - F.size("kept"), F.lit(0)).alias("removed_lines")
    new_text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text")).alias("text")
    return cut.select(*[new_text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"], removed)


def deduplicated_documents(spark, root: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and how many lines went."""
    return without_repeated_runs(read(spark, root, "documents")).select(
        "doc_id", F.col("removed_lines").cast("long").alias("removed_lines"), "text")

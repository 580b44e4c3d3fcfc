"""Season results listing: regular-season lines by week, post-season lines by playoff bucket.

Lines keep feed order (page_year, event_pos) within their bucket. Numbering uses
``number_within_groups``, so a crowded week is numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from scorebook.constants import DEFAULT_LISTING_SEASONS, PLAYOFF_BUCKETS, REGULAR_SEASON, UNKNOWN_WEEK
from scorebook.functions.rounds import bucket_order, playoff_bucket
from scorebook.functions.text import result_line
from scorebook.operators.feed import season_page_status, select_season_rows
from scorebook.operators.sequence import number_within_groups

PLAYOFFS = "Playoffs"
LISTING_COLUMNS = ["season_year", "section", "bucket", "bucket_order", "pos", "line"]


def listed_seasons(page_status: DataFrame, seasons: Iterable[int]) -> DataFrame:
    """Requested seasons whose first page was fetched; only these get a listing."""
    status = season_page_status(page_status, seasons)
    return status.filter(F.col("status") != "missing").select("season_year")


def listing_lines(rows: DataFrame, era_aware: bool = False) -> DataFrame:
    """Bucketed result lines (without positions) from season rows of the feed.

    ``rows`` carries season (int), slug, week, page_year, event_pos and the sides.
    Weeks get their ``bucket_order`` with their positions.
    """
    line = result_line(F.col("home_team"), F.col("home_score"), F.col("away_score"), F.col("away_team"))
    base = rows.select(F.col("season").alias("season_year"), "slug", "week", "page_year", "event_pos",
                       line.alias("line"))
    regular = base.filter(F.col("slug") == "regular-season").select(
        "season_year", F.lit(REGULAR_SEASON).alias("section"),
        F.coalesce(F.col("week").cast("string"), F.lit(UNKNOWN_WEEK)).alias("bucket"),
        "page_year", "event_pos", "line", F.lit(None).cast("int").alias("bucket_order"))
    bucket = playoff_bucket(F.col("week"), F.col("season_year"), era_aware)
    post = (base.filter(F.col("slug") == "post-season")
            .select("season_year", F.lit(PLAYOFFS).alias("section"), bucket.alias("bucket"),
                    "page_year", "event_pos", "line")
            .filter(F.col("bucket").isNotNull())
            .withColumn("bucket_order", bucket_order(F.col("bucket"))))
    return regular.unionByName(post)


def positioned_listing(lines: DataFrame, seasons: DataFrame) -> DataFrame:
    """Number lines within buckets and add one empty row per missing playoff bucket.

    Weeks are ranked from the numbered lines, which are stored, so the feed is read once.
    """
    numbered = number_within_groups(lines, ["season_year", "section", "bucket"], ["page_year", "event_pos"])
    week_rank = F.dense_rank().over(Window.partitionBy("season_year")
                                    .orderBy(F.col("bucket").try_cast("int").asc_nulls_last()))
    weeks = (numbered.filter(F.col("section") == REGULAR_SEASON).select("season_year", "section", "bucket").distinct()
             .withColumn("_week_rank", week_rank.cast("int")))
    numbered = (numbered.join(weeks, ["season_year", "section", "bucket"], "left")
                .withColumn("bucket_order", F.coalesce("bucket_order", "_week_rank")))
    buckets = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(i).alias("bucket_order"))
                        for i, b in enumerate(PLAYOFF_BUCKETS, start=1)])
    expected = seasons.select("season_year", F.lit(PLAYOFFS).alias("section"), F.inline(buckets))
    present = numbered.filter(F.col("section") == PLAYOFFS).select("season_year", "bucket").distinct()
    empty = (expected.join(present, ["season_year", "bucket"], "left_anti")
             .select("season_year", "section", "bucket", "bucket_order",
                     F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("line")))
    return numbered.select(*LISTING_COLUMNS).unionByName(empty)


def season_listing(events: DataFrame, page_status: DataFrame, seasons: Iterable[int] | None = None,
                   era_aware: bool = False) -> DataFrame:
    """Listing rows of the requested seasons (default 2022-2024); seasons whose page failed are absent."""
    years = sorted(set(DEFAULT_LISTING_SEASONS if seasons is None else seasons))
    rows = select_season_rows(events, page_status, years)
    listed = listed_seasons(page_status, years)
    lines = listing_lines(rows.join(listed.withColumnRenamed("season_year", "season"), "season", "left_semi"),
                          era_aware)
    return positioned_listing(lines, listed)


def _json_text(value):
    """A JSON string literal for a text column (null gives null)."""
    wrapped = F.to_json(F.array(value))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def listing_fragments(listing: DataFrame) -> DataFrame:
    """JSON text pieces that, in (season_year, part, bucket_order, pos) order, spell each season's document.

    Document: {"Regular Season": {week: [lines]}, "Playoffs": {bucket: [lines]}}.
    """
    seasons = listing.groupBy("season_year").agg(
        F.count_if(F.col("section") == REGULAR_SEASON).alias("_regular"))
    key = _json_text(F.col("bucket"))
    first_in_bucket = F.col("pos").isNull() | (F.col("pos") == 1)
    opener = F.concat(F.when(F.col("bucket_order") == 1, F.lit("")).otherwise(F.lit("],")), key, F.lit(":["))
    body = F.when(F.col("line").isNull(), F.lit("")).otherwise(_json_text(F.col("line")))
    text = F.when(first_in_bucket, F.concat(opener, body)).otherwise(F.concat(F.lit(","), body))
    lines = listing.select("season_year",
                           F.when(F.col("section") == REGULAR_SEASON, F.lit(1)).otherwise(F.lit(3)).alias("part"),
                           "bucket_order", F.coalesce("pos", F.lit(0)).alias("pos"), text.alias("value"))
    marks = seasons.select("season_year", F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.lit('{"Regular Season":{').alias("value")),
        F.struct(F.lit(2).alias("part"),
                 F.when(F.col("_regular") > 0, F.lit(']},"Playoffs":{')).otherwise(F.lit('},"Playoffs":{'))
                 .alias("value")),
        F.struct(F.lit(4).alias("part"), F.lit("]}}").alias("value")))).alias("m"))
    marks = marks.select("season_year", F.col("m.part").alias("part"), F.lit(0).alias("bucket_order"),
                         F.lit(0).alias("pos"), F.col("m.value").alias("value"))
    return lines.unionByName(marks)


def write_documents(fragments: DataFrame, key: str, order: list[str], path: str, replace: str = "static") -> None:
    """Write one JSON document per ``key`` value from ordered text fragments.

    Rows are range-partitioned and sorted in document order, so a document is
    written by as many tasks as its size asks for: its part files, joined in the
    order of their names, spell it. ``replace`` is the partition overwrite mode:
    "static" drops documents of other keys, "dynamic" leaves them.
    """
    (fragments.repartitionByRange(key, *order).sortWithinPartitions(key, *order).select(key, "value")
     .write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(key).text(path))

"""Raw scoreboard pages: one JSON document per calendar year.

Pages land as ``<dir>/page_year=<YYYY>/<file>.json``. Each document holds an
``events`` list; exploding it with positions gives the landed-feed layout the
rest of the library works on, so pages and the landed table are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyspark.sql.types import IntegerType

from scorebook.schemas import SCOREBOARD_PAGE, with_field

PAGE_WITH_YEAR = with_field(SCOREBOARD_PAGE, "page_year", IntegerType())


def read_pages(spark: SparkSession, pages_dir: str, landed_at: str | None = None) -> DataFrame:
    """Read raw pages into the landed-feed layout.

    Each file is parsed whole (multi-line JSON), so one page is one task; pages
    are per calendar year and capped by the feed, and years spread across tasks.
    The event id is the feed's own id when it is numeric.
    """
    pages = (spark.read.schema(PAGE_WITH_YEAR).option("multiLine", True)
             .option("recursiveFileLookup", False).json(pages_dir))
    events = pages.select("page_year", F.posexplode("events").alias("event_pos", "event"))
    return events.select(
        F.col("event.id").try_cast("bigint").alias("event_id"),
        "page_year",
        F.col("event_pos").cast("bigint").alias("event_pos"),
        (F.lit(landed_at).cast("timestamp") if landed_at else F.current_timestamp()).alias("landed_at"),
        "event.name", "event.date", "event.season", "event.week", "event.competitions",
    )


def page_status_from_pages(spark: SparkSession, pages_dir: str, status_code: int = 200) -> DataFrame:
    """A fetch log for landed pages when none was kept: every landed page counts as fetched."""
    years = spark.read.schema(PAGE_WITH_YEAR).option("multiLine", True) \
        .json(pages_dir).select("page_year").distinct()
    return years.select("page_year", F.lit(status_code).alias("status_code"),
                        F.current_timestamp().alias("fetched_at"))

"""How feed rows land: in which bursts, which events are news, and how long after their page's fetch.

Rows may arrive in any order and months late, so no row is ever dropped for being
late. Each job keeps what it needs to know about earlier rows as small tables that
grow with time or pages, reports at once what it can tell, and reports corrections
when a late row changes it. The tables a job returns are exact for all rows so far.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructType

from scorebook.schemas import PAGE_STATUS, SCOREBOARD_EVENTS, with_field
from scorebook.session import job_dir
from scorebook.sources.tables import read_if_written
from scorebook.streaming.jobs import complete_counts, landed, run, stream

BURST_GAP = 30 * 60 * 1_000_000
REPEATS_WITHIN = 7 * 24 * 3600 * 1_000_000
FETCH_DISTANCE = 3600 * 1_000_000


@dataclass(frozen=True)
class BatchLog:
    """Rows that micro-batches wrote, each batch to a partition of its own, which a replay writes anew."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """All rows, with their ``batch_id``."""
        schema = with_field(StructType.fromDDL(self.schema), "batch_id", LongType())
        written = read_if_written(self.spark, self.path, schema)
        return self.spark.createDataFrame([], schema) if written is None else written


def _bin(at: str, width: int) -> Column:
    return F.floor(F.unix_micros(at) / width)


def landing_bins(events: DataFrame) -> DataFrame:
    """Landed rows per page and half hour: (page_year, bin, first, last, landed_rows).

    Rows of one half hour are always in one burst, so bursts can be told from these.
    """
    return (events.groupBy("page_year", _bin("landed_at", BURST_GAP).alias("bin"))
            .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("landed_rows")))


def bursts(bins: DataFrame) -> DataFrame:
    """Runs of rows of a page with at most half an hour between neighbours.

    Windows run over bins, of which a page has no more than its time has half hours.
    """
    by_time = Window.partitionBy("page_year").orderBy("bin")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    return (bins.withColumn("starts", F.when(gap <= BURST_GAP, 0).otherwise(1))
            .withColumn("burst", F.sum("starts").over(by_time)).groupBy("page_year", "burst")
            .agg(F.min("first").alias("first_landed"), F.max("last").alias("last_landed"),
                 F.sum("landed_rows").alias("landed_rows")).drop("burst"))


def streaming_landing_sessions(spark: SparkSession, root: str, source: str | None = None, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """The bursts in which each page's rows landed, as they stand now.

    A burst has ended once a row of any page landed more than half an hour after
    it. Each micro-batch writes the bursts that have ended since to the job's
    ``reports``, and those that late rows have changed again, marked ``corrected``:
    such a burst replaces all earlier reports of its page that it overlaps.
    """
    out = out_dir or job_dir(spark, "streaming_landing_sessions", root)
    log = BatchLog(spark, f"{out}/reports", "page_year int, first_landed timestamp, last_landed timestamp, "
                                            "landed_rows long, corrected boolean")

    def report(bins: DataFrame, batch_id: int) -> None:
        newest = bins.agg(F.max("last")).first()[0]
        ended = bursts(bins).filter(F.unix_micros(F.lit(newest)) - F.unix_micros("last_landed") > BURST_GAP)
        earlier = log.read().filter(F.col("batch_id") < batch_id)
        fresh = ended.join(earlier, ended.columns, "left_anti").alias("new")
        old = earlier.select("page_year", "first_landed", "last_landed").alias("old")
        overlaps = ((F.col("new.page_year") == F.col("old.page_year")) & (F.col("old.first_landed") <= F.col("new.last_landed"))
                    & (F.col("old.last_landed") >= F.col("new.first_landed")))
        marked = fresh.join(old, overlaps, "left_semi").withColumn("corrected", F.lit(True)).unionByName(
            fresh.join(old, overlaps, "left_anti").withColumn("corrected", F.lit(False)))
        log.write(marked, batch_id)

    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    return bursts(complete_counts(landing_bins(events), out, report))


EVENT_WEEK = ("event_id long, week long, first struct<landed_at: timestamp, page_year: int, event_pos: bigint>, "
              "last timestamp")


def event_weeks(events: DataFrame) -> DataFrame:
    """First landing and last time per event and week: (event_id, week, first, last). Merges with others of its kind.

    Within a week only the first landing can be news, so nothing else is kept.
    """
    return (events.groupBy("event_id", _bin("landed_at", REPEATS_WITHIN).alias("week"))
            .agg(F.min(F.struct("landed_at", "page_year", "event_pos")).alias("first"), F.max("landed_at").alias("last")))


def merged_weeks(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy("event_id", "week").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def news(weeks: DataFrame) -> DataFrame:
    """Landings with none of the same event in the seven days before."""
    before = weeks.select("event_id", (F.col("week") + 1).alias("week"), F.col("last").alias("before"))
    since = F.unix_micros("first.landed_at") - F.unix_micros("before")
    return (weeks.join(before, ["event_id", "week"], "left").filter(F.col("before").isNull() | (since > REPEATS_WITHIN))
            .select("event_id", "first.*"))


def streaming_first_landings(spark: SparkSession, root: str, source: str | None = None, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Each event's landings that are news, as they stand now.

    Each micro-batch passes news on by writing it to the job's ``passed`` folder,
    unless a landing within seven days of it, before or after, had arrived already:
    a consumer of that folder never gets an event twice in a week, whatever the
    order of arrival. A micro-batch reads what is known of its own weeks and the
    weeks beside them only.
    """
    out = out_dir or job_dir(spark, "streaming_first_landings", root)
    known = BatchLog(spark, f"{out}/weeks", EVENT_WEEK)
    passed = BatchLog(spark, f"{out}/passed", "event_id long, landed_at timestamp, page_year int, event_pos long")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        known.write(event_weeks(batch), batch_id, ("week",))
        stored = known.read()
        arrived = stored.filter(F.col("batch_id") == batch_id).drop("batch_id")
        weeks = {r.week + d for r in arrived.select("week").distinct().collect() for d in (-1, 0, 1)}  # one value a week
        earlier = stored.filter((F.col("batch_id") < batch_id) & F.col("week").isin(*weeks))
        beside = (merged_weeks(earlier).withColumn("week", F.explode(F.array(F.col("week") - 1, F.col("week"), F.col("week") + 1)))
                  .select("event_id", "week", F.unix_micros("first.landed_at").alias("_from"), F.unix_micros("last").alias("_to")))
        fresh = news(arrived).withColumn("week", _bin("landed_at", REPEATS_WITHIN))
        at = F.unix_micros("landed_at")
        close = ((fresh["event_id"] == beside["event_id"]) & (fresh["week"] == beside["week"])
                 & (F.col("_from") <= at + REPEATS_WITHIN) & (F.col("_to") >= at - REPEATS_WITHIN))
        passed.write(fresh.join(beside, close, "left_anti").drop("week"), batch_id)

    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    run(events.select("event_id", "landed_at", "page_year", "event_pos").writeStream.foreachBatch(pass_on), f"{out}/_checkpoint")
    return news(merged_weeks(known.read()))


LANDED_ROW = "event_id long, page_year int, event_pos long, landed_at timestamp"
FETCH = "page_year int, fetched_at timestamp, status_code int"


def with_fetch(rows: DataFrame, fetches: DataFrame, how: str = "left") -> DataFrame:
    """Landed rows with the fetch of their page, if it was at most an hour away.

    Fetches are broadcast: there is one for each calendar year.
    """
    pages = fetches.select(F.col("page_year").alias("_page"), "fetched_at", "status_code")
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (rows.join(F.broadcast(pages), (F.col("page_year") == F.col("_page")) & (F.abs(delay) <= FETCH_DISTANCE), how)
            .select("event_id", "page_year", "event_pos", "landed_at", "fetched_at", "status_code", delay.alias("delay_us")))


def streaming_fetch_delay(spark: SparkSession, root: str, source: str | None = None, fetches: str | None = None,
                          out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every landed row with its page's fetch, as things stand now; both arrive as streams.

    Both streams run as one query with one checkpoint. Each micro-batch writes to the
    job's ``reports``: rows whose fetch is known, rows of earlier batches whose fetch
    has just come, and, with nulls, rows without a fetch once something has landed or
    been fetched more than an hour after them. If a fetch comes later still, the row
    is reported again with it.
    """
    out = out_dir or job_dir(spark, "streaming_fetch_delay", root)
    rows = BatchLog(spark, f"{out}/rows", LANDED_ROW)
    pages = BatchLog(spark, f"{out}/fetches", FETCH)
    clock = BatchLog(spark, f"{out}/clock", "newest long")
    reports = BatchLog(spark, f"{out}/reports", f"{LANDED_ROW}, fetched_at timestamp, status_code int, delay_us long")

    def report(batch: DataFrame, batch_id: int) -> None:
        rows.write(batch.filter("landed_at is not null").select("event_id", "page_year", "event_pos", "landed_at"),
                   batch_id, ("page_year",))
        pages.write(batch.filter("fetched_at is not null").select("page_year", "fetched_at", "status_code"), batch_id)
        all_rows, all_pages = rows.read().filter(F.col("batch_id") <= batch_id), pages.read().filter(F.col("batch_id") <= batch_id)
        new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        before = clock.read().filter(old).agg(F.max("newest")).first()[0] or 0
        seen = (all_rows.filter(new).select(F.unix_micros("landed_at").alias("at"))
                .unionByName(all_pages.filter(new).select(F.unix_micros("fetched_at").alias("at"))))
        now = max(before, seen.agg(F.max("at")).first()[0] or 0)
        clock.write(spark.createDataFrame([(now,)], clock.schema), batch_id)

        fetched = [r.page_year for r in all_pages.filter(new).select("page_year").distinct().collect()]  # calendar years
        matched = with_fetch(all_rows.filter(new), all_pages, "inner").unionByName(
            with_fetch(all_rows.filter(old & F.col("page_year").isin(*fetched)), all_pages.filter(new), "inner"))
        age = F.lit(now) - F.unix_micros("landed_at")
        just_due = (age > FETCH_DISTANCE) & (new | (F.unix_micros("landed_at") >= before - FETCH_DISTANCE))
        alone = with_fetch(all_rows.filter(just_due), all_pages).filter("fetched_at is null")
        reports.write(matched.unionByName(alone), batch_id)

    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    status = stream(spark, fetches or landed(root, "page_status"), PAGE_STATUS, max_files)
    both = events.select("event_id", "page_year", "event_pos", "landed_at").unionByName(status, allowMissingColumns=True)
    run(both.writeStream.foreachBatch(report), f"{out}/_checkpoint")
    return with_fetch(rows.read(), pages.read())

"""Streaming versions of the extract, the load, the listings, running statistics and alerts."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.constants import DEFAULT_LISTING_SEASONS
from scorebook.operators import feed as feed_ops, franchises, listing as listing_ops, scorelines
from scorebook.operators.load import valid_rows
from scorebook.plans.listing import write_season_documents
from scorebook.plans.load import load
from scorebook.schemas import GAMES, SCOREBOARD_EVENTS, SEASON_LISTING
from scorebook.session import job_dir
from scorebook.sources.tables import read_if_written, read_page_status, read_table, table_path
from scorebook.sources.warehouse import Warehouse, write_table


def landed(root: str, name: str) -> str:
    """Stream path of a table: a glob, so a single Parquet file and a folder of files both work."""
    return table_path(root, name) + "*"


def stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run(writer, checkpoint: str, trigger_once: bool = True) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=trigger_once).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_extract(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                      source: str | None = None, out_dir: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Extract games from landed feed rows as they arrive; returns everything extracted so far.

    The extract is row-local (filters, projections, broadcast lookups of failed
    pages), so late rows simply pass through when they land; the file sink and
    checkpoint make each row appear exactly once.
    """
    out = out_dir or job_dir(spark, "streaming_extract", root)
    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    games = feed_ops.extract_games(events, read_page_status(spark, root), seasons)
    run(games.writeStream.format("parquet").option("path", f"{out}/games").outputMode("append"),
         f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/games").select(*feed_ops.EXTRACT_COLUMNS)


def streaming_load_warehouse(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                             source: str | None = None, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Load games as feed rows land; returns every game the stream appended.

    Each micro-batch runs the batch load as load ``stream-<batch id>``: it is
    validated and quarantined, new teams and seasons are added, and games get
    ids above everything stored. A replayed batch rewrites its own batch
    partitions, so a restart neither loses nor repeats games.
    """
    out = out_dir or job_dir(spark, "streaming_load_warehouse", root)
    wh = Warehouse(root=out, base=root)
    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    games = feed_ops.extract_games(events, read_page_status(spark, root), seasons)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load(batch, wh, f"stream-{batch_id:012d}")

    run(games.writeStream.foreachBatch(load_batch), f"{out}/_checkpoint")
    return wh.appended(spark, "games", "stream-")


def streaming_season_results(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                             source: str | None = None, out_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Keep season listings current as rows land; returns the current listing rows.

    Each micro-batch stores its season rows, then rebuilds the listing and the
    document of only the seasons it touched, from all rows stored for them, so a
    row that lands months late takes its feed-order place.
    """
    years = sorted(set(DEFAULT_LISTING_SEASONS if seasons is None else seasons))
    out = out_dir or job_dir(spark, "streaming_season_results", root)
    page_status = read_page_status(spark, root)
    listed = listing_ops.listed_seasons(page_status, years)
    landed_path, listing_path, docs_path = f"{out}/rows", f"{out}/listing", f"{out}/documents"
    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    rows = feed_ops.select_season_rows(events, page_status, years).join(
        F.broadcast(listed.withColumnRenamed("season_year", "season")), "season", "left_semi").select(
        "season", "slug", "week", "page_year", "event_pos", "home_team", "away_team", "home_score", "away_score")

    stored_rows = rows.withColumn("batch_id", F.lit(0).cast("long")).schema

    def publish(listing: DataFrame) -> None:
        """Replace the listing and documents of the seasons in ``listing`` and leave the others."""
        listing = listing.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (listing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("season_year").parquet(listing_path))
            write_season_documents(listing, docs_path, replace="dynamic")
        finally:
            listing.unpersist()

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed_path}/batch_id={batch_id}")
        landed_rows = spark.read.schema(stored_rows).parquet(landed_path)
        # at most one value per requested season
        touched = [r.season for r in landed_rows.where(F.col("batch_id") == batch_id).select("season").distinct().collect()]
        if touched:
            seasons_df = spark.createDataFrame([(y,) for y in touched], "season_year int")
            lines = listing_ops.listing_lines(landed_rows.where(F.col("season").isin(touched)).drop("batch_id"))
            publish(listing_ops.positioned_listing(lines, seasons_df))

    run(rows.writeStream.foreachBatch(rebuild), f"{out}/_checkpoint")
    current = read_if_written(spark, listing_path, SEASON_LISTING)
    quiet = listed if current is None else listed.join(current.select("season_year").distinct(), "season_year", "left_anti")
    silent = [r.season_year for r in quiet.collect()]
    if silent:
        no_lines = spark.createDataFrame([], "season_year int, section string, bucket string, page_year int, "
                                             "event_pos long, line string, bucket_order int")
        publish(listing_ops.positioned_listing(no_lines, spark.createDataFrame([(y,) for y in silent], "season_year int")))
    return (spark.createDataFrame([], SEASON_LISTING) if current is None and not silent
            else spark.read.schema(SEASON_LISTING).parquet(listing_path)).select(*listing_ops.LISTING_COLUMNS)


def complete_counts(counts: DataFrame, out: str,
                     then: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run a complete-mode aggregate, rewriting its result table after every micro-batch.

    ``then`` gets the stored result and the batch id; a replayed batch calls it again.
    """
    spark = counts.sparkSession
    result = f"{out}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, result, "counts")
        if then is not None:
            then(spark.read.parquet(table_path(result, "counts")), batch_id)

    run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")
    return spark.read.parquet(table_path(result, "counts"))


def streaming_scoreline_frequency(spark: SparkSession, root: str, source: str | None = None,
                                  out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running games per scoreline over appended games; counts live in the checkpoint's state."""
    out = out_dir or job_dir(spark, "streaming_scoreline_frequency", root)
    games = stream(spark, source or landed(root, "games"), GAMES, max_files)
    return complete_counts(scorelines.scoreline_frequency(games), out)


def streaming_franchise_totals(spark: SparkSession, root: str, source: str | None = None,
                               out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running games and wins per franchise over appended games; teams, seasons, aliases are lookups."""
    out = out_dir or job_dir(spark, "streaming_franchise_totals", root)
    games = stream(spark, source or landed(root, "games"), GAMES, max_files)
    log = franchises.franchise_game_log(games, read_table(spark, root, "teams"),
                                        read_table(spark, root, "seasons"), read_table(spark, root, "team_aliases"))
    return complete_counts(franchises.franchise_totals(log), out)


def streaming_team_profile(spark: SparkSession, root: str, source: str | None = None,
                           out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running profile of every franchise over appended games.

    The state holds one row per franchise and season. Every micro-batch also
    rewrites the two series ``regular_season_wins`` and ``win_rate_by_season``
    in the job's ``series`` folder.
    """
    out = out_dir or job_dir(spark, "streaming_team_profile", root)
    teams, aliases = read_table(spark, root, "teams"), read_table(spark, root, "team_aliases")
    games = stream(spark, source or landed(root, "games"), GAMES, max_files)
    log = franchises.franchise_game_log(games, teams, read_table(spark, root, "seasons"), aliases)

    def publish_series(stats: DataFrame, batch_id: int) -> None:
        summary = franchises.franchise_season_summary(stats)
        wins = summary.filter(F.col("regular_games") > 0).select(
            "franchise", "season_year", F.col("regular_wins").alias("wins"))
        write_table(wins, f"{out}/series", "regular_season_wins")
        write_table(summary.select("franchise", "season_year", "win_rate"), f"{out}/series", "win_rate_by_season")

    stats = complete_counts(franchises.franchise_season_stats(log), out, publish_series)
    return franchises.team_profile(stats, teams, aliases)


def streaming_scoreline_alerts(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                               source: str | None = None, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Scorelines of landing feed games that no stored game has; returns them as they stand now.

    When a scoreline first lands, the micro-batch writes one alert for it to its
    own partition of the job's ``alerts`` folder, which a replay rewrites. A late
    row with an earlier place in feed order changes the result, not the alert.
    """
    out = out_dir or job_dir(spark, "streaming_scoreline_alerts", root)
    events = stream(spark, source or landed(root, "scoreboard_events"), SCOREBOARD_EVENTS, max_files)
    games = feed_ops.extract_games(events, read_page_status(spark, root), seasons)
    unseen = scorelines.unseen_scorelines(valid_rows(games), read_table(spark, root, "games"))
    stored = unseen.withColumn("batch_id", F.lit(0).cast("long")).schema

    def alert(current: DataFrame, batch_id: int) -> None:
        earlier = read_if_written(spark, f"{out}/alerts", stored)
        if earlier is not None:
            current = current.join(earlier.filter(F.col("batch_id") < batch_id), scorelines.SCORES, "left_anti")
        current.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    return complete_counts(unseen, out, alert)

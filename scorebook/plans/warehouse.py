"""Jobs over the stored warehouse: integrity checks, maintenance and reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.operators import franchises, load as load_ops, quality, scorelines, sync
from scorebook.operators.feed import extract_games
from scorebook.plans.feed import extracted
from scorebook.session import job_dir
from scorebook.sources.tables import read_feed, read_page_status, read_table, table_path
from scorebook.sources.warehouse import write_table


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "games"), read_table(spark, root, "teams"),
            read_table(spark, root, "seasons"))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows breaking a not-null or allowed-value rule."""
    return quality.check_row_rules(*_tables(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Unique-key values held by more than one stored row."""
    return quality.check_unique_keys(*_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Games pointing to a missing season or team."""
    return quality.check_foreign_keys(*_tables(spark, root))


def cascade_delete(spark: SparkSession, root: str, years: Iterable[int] = range(1946, 1950),
                   out_dir: str | None = None) -> DataFrame:
    """Delete seasons of ``years`` and their games; writes the remaining tables, returns removed games."""
    games, _, seasons = _tables(spark, root)
    kept_seasons, kept_games, removed = quality.cascade_delete(games, seasons, years)
    target = out_dir or job_dir(spark, "cascade_delete", root)
    write_table(kept_seasons, target, "seasons")
    write_table(kept_games, target, "games")
    return removed.select("game_id", "season_id")


def cascade_delete_teams(spark: SparkSession, root: str,
                         names: Iterable[str] = ("St Aubin Rovers", "Port Calloway Sailors"),
                         out_dir: str | None = None) -> DataFrame:
    """Delete teams by exact name with all their games; writes the remaining tables, returns removed games."""
    games, teams, _ = _tables(spark, root)
    kept_teams, kept_games, removed = quality.cascade_delete_teams(games, teams, list(names))
    target = out_dir or job_dir(spark, "cascade_delete_teams", root)
    write_table(kept_teams, target, "teams")
    write_table(kept_games, target, "games")
    return removed.select("game_id", "home_team_id", "away_team_id")


def repair_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write repaired tables and the quarantined games to the job's folder; returns the repaired games."""
    games, teams, seasons, quarantined = quality.repaired(*_tables(spark, root))
    target = out_dir or job_dir(spark, "repair_warehouse", root)
    write_table(teams, target, "teams")
    write_table(seasons, target, "seasons")
    write_table(quarantined, target, "quarantined_games")
    write_table(games, target, "games")
    return read_table(spark, target, "games")


def sync_warehouse(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                   stored: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Bring the games stored in folder ``stored`` (default ``root``) up to date from the feed under ``root``.

    Writes whole new tables of games, teams and seasons, the rejected feed rows
    and the changes to another folder, so a stopped run leaves the stored tables
    as they were and a rerun starts afresh. Returns the changes: one row per
    corrected or added game.
    """
    target = out_dir or job_dir(spark, "sync_warehouse", root)
    if target == (stored or root):
        raise ValueError("the synchronised tables need a folder of their own")
    games, teams, known_seasons = _tables(spark, stored or root)
    feed = extract_games(read_feed(spark, root), read_page_status(spark, root), seasons,
                         with_date=True, with_landing=True)
    write_table(load_ops.load_rejects(feed), target, "load_rejects")
    write_table(sync.newest_games(load_ops.valid_rows(feed)), target, "feed_games")
    newest = spark.read.parquet(table_path(target, "feed_games"))
    write_table(teams.unionByName(load_ops.new_teams(newest, teams)), target, "teams")
    write_table(known_seasons.unionByName(load_ops.new_seasons(newest, known_seasons)), target, "seasons")

    named = sync.identified(games, teams, known_seasons)
    write_table(sync.corrected_games(named, newest), target, "compared_games")
    kept = spark.read.parquet(table_path(target, "compared_games"))
    added = sync.missing_games(named, newest, read_table(spark, target, "teams"), read_table(spark, target, "seasons"),
                               load_ops.max_id(games, "game_id") + 1)
    # numbering leaves many small parts; as files they would be dealt out unevenly to the tasks that read the games
    evenly = added.select(*games.columns).hint("rebalance")
    write_table(kept.select(*games.columns).unionByName(evenly), target, "games")
    columns = ["action", "game_id", F.col("year").alias("season_year"), "season_type", "home_team", "away_team",
               "week", "home_score", "away_score", "date", "round"]
    changes = (kept.filter("changed").withColumn("action", F.lit("updated")).select(*columns)
               .unionByName(added.withColumn("action", F.lit("added")).select(*columns)))
    write_table(changes, target, "changes")
    return spark.read.parquet(table_path(target, "changes"))


def duplicate_games(spark: SparkSession, root: str) -> DataFrame:
    """Games stored more than once under different ids."""
    return quality.duplicate_games(read_table(spark, root, "games"))


def round_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored games per season year and round, unknown seasons and odd rounds included."""
    games, _, seasons = _tables(spark, root)
    years = seasons.select("season_id", F.col("year").alias("season_year"))
    return (games.join(years, "season_id", "left").groupBy("season_year", "round")
            .agg(F.count(F.lit(1)).alias("games")))


def games_wide(spark: SparkSession, root: str) -> DataFrame:
    """Every stored game with its season year and raw club names."""
    games, teams, seasons = _tables(spark, root)
    return scorelines.games_wide(games, seasons, teams).select(
        "game_id", "season_year", "home_team", "away_team", "home_score", "away_score", "week", "round")


def team_name_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Stored names that an alias misses only by case, spacing or punctuation."""
    return franchises.team_name_near_misses(read_table(spark, root, "teams"),
                                            read_table(spark, root, "team_aliases"))


def feed_store_difference(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Games that the feed would load more often, or less often, than the warehouse holds them."""
    feed = load_ops.valid_rows(extracted(spark, root, seasons)).select(
        F.col("year").alias("season_year"), "season_type", "home_team", "away_team", "week",
        F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"), F.col("round_type").alias("round"))
    stored = sync.identified(*_tables(spark, root)).withColumnRenamed("year", "season_year")
    return quality.count_differences(feed, stored)


def games_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Stored games by season year, season type and round, with all subtotals and the grand total."""
    return quality.games_with_subtotals(read_table(spark, root, "games"), read_table(spark, root, "seasons"))


def season_load_reconciliation(spark: SparkSession, root: str,
                               seasons: Iterable[int] | None = None) -> DataFrame:
    """Games the feed yields versus games stored, per season year and type."""
    games, _, stored_seasons = _tables(spark, root)
    feed = (load_ops.valid_rows(extracted(spark, root, seasons))
            .groupBy("year", F.col("season_type").alias("type")).agg(F.count(F.lit(1)).alias("feed_games")))
    stored = (games.join(stored_seasons, "season_id")
              .groupBy("year", "type").agg(F.count(F.lit(1)).alias("stored_games")))
    both = feed.join(stored, ["year", "type"], "full")
    zero = F.lit(0).cast("long")
    return both.select("year", "type", F.coalesce("feed_games", zero).alias("feed_games"),
                       F.coalesce("stored_games", zero).alias("stored_games"),
                       (F.coalesce("stored_games", zero) - F.coalesce("feed_games", zero)).alias("difference"))

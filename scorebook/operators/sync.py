"""Bringing stored games up to date from the landed feed.

A game is known by season year, season type, both raw club names and week (null
equal to null). Names and seasons are matched as text, so doubled dimension rows
do not hide a stored game. Sorts and joins put a hash of the five values first: it
differs between nearly all games, while years and season types hardly do, and so
settles most comparisons at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from scorebook.functions.scores import parse_kickoff
from scorebook.operators.load import season_keys, team_keys
from scorebook.operators.sequence import number_rows

IDENTITY = ["year", "season_type", "home_team", "away_team", "week"]
CORRECTED = ["home_score", "away_score", "date", "round"]


def newest_games(valid: DataFrame) -> DataFrame:
    """The newest landed row of every game; ``valid`` carries ``landed_date`` and ``landed_at``."""
    row = F.struct("landed_at", "page_year", "event_pos", parse_kickoff(F.col("landed_date")).alias("date"),
                   F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"),
                   F.col("round_type").alias("round"))
    return (valid.groupBy(F.xxhash64(*IDENTITY).alias("_hash"), *IDENTITY).agg(F.max(row).alias("_row"))
            .select(*IDENTITY, "_row.*"))


def identified(games: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Stored games with season year, season type and club names; nulls where an id is unknown."""
    return (games.join(seasons.select("season_id", "year", F.col("type").alias("season_type")), "season_id", "left")
            .join(teams.toDF("home_team_id", "home_team"), "home_team_id", "left")
            .join(teams.toDF("away_team_id", "away_team"), "away_team_id", "left"))


def _same_game(feed: DataFrame, stored: DataFrame) -> Column:
    """Join condition between ``feed``, whose columns start with an underscore, and ``stored``."""
    alike = F.xxhash64(*[feed[f"_{c}"] for c in IDENTITY]) == F.xxhash64(*[stored[c] for c in IDENTITY])
    known = reduce(Column.__and__, [feed[f"_{c}"] == stored[c] for c in IDENTITY if c != "week"], alike)
    return known & feed["_week"].eqNullSafe(stored["week"])


def corrected_games(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Every stored game with the feed's values where it has any, and whether that ``changed`` it."""
    feed = newest.select(*[F.col(c).alias(f"_{c}") for c in IDENTITY + CORRECTED])
    both = stored.join(feed, _same_game(feed, stored), "left")
    changed = reduce(Column.__or__, [F.col(f"_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}"))
                                     for c in CORRECTED])
    return (both.withColumn("changed", changed)
            .withColumns({c: F.coalesce(F.col(f"_{c}"), F.col(c)) for c in CORRECTED})
            .select(*stored.columns, "changed"))


def missing_games(stored: DataFrame, newest: DataFrame, teams: DataFrame, seasons: DataFrame,
                  first_game_id: int) -> DataFrame:
    """Feed games that no stored row matches, with keys and fresh ids in feed order."""
    feed = newest.select(*[F.col(c).alias(f"_{c}") for c in newest.columns])
    fresh = feed.join(stored, _same_game(feed, stored), "left_anti").toDF(*newest.columns)
    # numbering reads its rows twice, first to find the bounds of its partitions
    fresh = fresh.checkpoint()
    names = team_keys(teams)
    keyed = (fresh.join(season_keys(seasons).withColumnRenamed("type", "season_type"), ["year", "season_type"])
             .join(names.toDF("home_team", "home_team_id"), "home_team")
             .join(names.toDF("away_team", "away_team_id"), "away_team")
             .withColumn("date", F.coalesce("date", F.timestamp_seconds(F.lit(0)))))
    order = ["year", "page_year", "event_pos", "season_type", "home_team", "away_team", "week"]
    return number_rows(keyed, order, name="game_id", start=first_game_id)

"""Franchise jobs: the game log and every team statistic built on it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.operators import franchises as ops, lineages, ratings
from scorebook.operators.skyline import skyline
from scorebook.operators.feed import extract_games
from scorebook.operators.load import valid_rows
from scorebook.sources.tables import read_feed, read_page_status, read_table


def _dims(spark, root):
    return (read_table(spark, root, "games"), read_table(spark, root, "teams"),
            read_table(spark, root, "seasons"), read_table(spark, root, "team_aliases"))


def _log(spark, root) -> DataFrame:
    return ops.franchise_game_log(*_dims(spark, root))


def _sided(spark, root) -> DataFrame:
    return ops.sided_games(*_dims(spark, root))


def franchise_game_log(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root)


def franchise_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.franchise_totals(_log(spark, root))


def regular_season_wins(spark: SparkSession, root: str) -> DataFrame:
    return ops.regular_season_wins(ops.franchise_season_stats(_log(spark, root)))


def best_season(spark: SparkSession, root: str) -> DataFrame:
    return ops.best_season(ops.franchise_season_stats(_log(spark, root)))


def _dated_rows(spark: SparkSession, root: str, seasons: Iterable[int] | None) -> DataFrame:
    """Feed rows that pass the load rules, with kickoffs."""
    return valid_rows(extract_games(read_feed(spark, root), read_page_status(spark, root), seasons, with_date=True))


def longest_win_streaks(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Each franchise's longest run of wins by kickoff date, from the landed feed."""
    return ops.longest_win_streaks(ops.dated_franchise_log(_dated_rows(spark, root, seasons), read_table(spark, root, "team_aliases")))


def franchise_form(spark: SparkSession, root: str, seasons: Iterable[int] | None = None, games: int = 10) -> DataFrame:
    """How many of its last ten games a franchise had won at each of its games, from the landed feed."""
    log = ops.dated_franchise_log(_dated_rows(spark, root, seasons), read_table(spark, root, "team_aliases"))
    return ops.franchise_form(log, games)


def schedule_conflicts(spark: SparkSession, root: str, seasons: Iterable[int] | None = None, hours: int = 72) -> DataFrame:
    """Games of the landed feed that are less than three days from another game of the same franchise."""
    return ops.schedule_conflicts(_dated_rows(spark, root, seasons), read_table(spark, root, "team_aliases"), hours)


def skyline_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Franchise seasons that no other beats in wins, win rate and playoff wins at once."""
    stats = ops.franchise_season_stats(_log(spark, root)).filter(F.col("season_year").isNotNull())
    rated = stats.select("franchise", "season_year", F.col("wins").cast("long"),
                         (F.col("wins") / F.col("games")).cast("double").alias("win_rate"), F.col("playoff_wins").cast("long"))
    return skyline(rated, ["wins", "playoff_wins", "win_rate"])


def season_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every franchise's strength per season, from its results and the strength of its opponents."""
    return ratings.season_ratings(_sided(spark, root))


def club_lineages(spark: SparkSession, root: str) -> DataFrame:
    """All names of one club, over chains of renames and spelling variants, under its present name."""
    return lineages.club_lineages(read_table(spark, root, "teams"), read_table(spark, root, "team_aliases"))


def win_rate_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ops.win_rate_by_season(ops.franchise_season_stats(_log(spark, root)))


def season_win_rate_per_game(spark: SparkSession, root: str) -> DataFrame:
    return ops.season_win_rate_per_game(_log(spark, root))


def super_bowl_appearances(spark: SparkSession, root: str) -> DataFrame:
    return ops.super_bowl_appearances(ops.franchise_season_stats(_log(spark, root)))


def super_bowl_wins(spark: SparkSession, root: str) -> DataFrame:
    return ops.super_bowl_wins(ops.franchise_season_stats(_log(spark, root)))


def playoff_record(spark: SparkSession, root: str) -> DataFrame:
    return ops.playoff_record(ops.franchise_season_stats(_log(spark, root)))


def franchise_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.franchise_season_summary(ops.franchise_season_stats(_log(spark, root)))


def franchise_names(spark: SparkSession, root: str) -> DataFrame:
    return ops.franchise_names(read_table(spark, root, "teams"), read_table(spark, root, "team_aliases"))


def franchise_display_name(spark: SparkSession, root: str) -> DataFrame:
    return ops.franchise_display_name(read_table(spark, root, "teams"), read_table(spark, root, "team_aliases"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return ops.head_to_head(_sided(spark, root))


def franchise_rename_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.franchise_rename_history(_sided(spark, root))


def super_bowl_champions(spark: SparkSession, root: str) -> DataFrame:
    return ops.super_bowl_champions(_sided(spark, root))


@dataclass
class TeamProfile:
    profile: DataFrame
    regular_season_wins: DataFrame
    win_rate_by_season: DataFrame


def team_profile_report(spark: SparkSession, root: str, franchise: str | None = None) -> TeamProfile:
    """Profile rows plus the two per-season series behind the team charts."""
    games, teams, seasons, aliases = _dims(spark, root)
    stats = ops.franchise_season_stats(ops.franchise_game_log(games, teams, seasons, aliases))
    wins, rates = ops.regular_season_wins(stats), ops.win_rate_by_season(stats)
    if franchise is not None:
        wins = wins.filter(wins.franchise == franchise)
        rates = rates.filter(rates.franchise == franchise)
    return TeamProfile(ops.team_profile(stats, teams, aliases, franchise), wins, rates)


def team_profile(spark: SparkSession, root: str, franchise: str | None = None) -> DataFrame:
    """One profile row per franchise (or only ``franchise``)."""
    return team_profile_report(spark, root, franchise).profile

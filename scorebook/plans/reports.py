"""Bringing the warehouse up to date and publishing all reports from one state of it."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.operators import franchises, scorelines
from scorebook.plans.warehouse import sync_warehouse
from scorebook.session import job_dir
from scorebook.sources.tables import read_if_written, read_table, table_path
from scorebook.sources.warehouse import write_table

PUBLISHED = "number long, folder string"


def latest_reports(spark: SparkSession, path: str) -> str | None:
    """The folder of the reports and tables published last below ``path``; None before the first time."""
    editions = read_if_written(spark, f"{path}/published", PUBLISHED)
    return None if editions is None else editions.agg(F.max_by("folder", "number")).first()[0]


def refresh_reports(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Update the stored games from the feed, then publish the scoreline and team pages; returns the team page.

    A run writes its tables (teams, seasons, games, rejected feed rows) and reports
    to a folder of its own and names that folder in ``published`` as its last step,
    in one file. Readers who ask ``latest_reports`` so find everything from one run.
    A stopped run is never named; the next one starts afresh from the stored tables.
    """
    path = out_dir or job_dir(spark, "refresh_reports", root)
    folder = f"{path}/edition-{uuid.uuid4().hex}"
    sync_warehouse(spark, root, seasons, out_dir=folder)
    games, teams, known_seasons = (read_table(spark, folder, name) for name in ("games", "teams", "seasons"))
    aliases = read_table(spark, root, "team_aliases")

    # both pages read stored counts, so that the games are gone through once for each
    write_table(scorelines.scoreline_frequency(games), folder, "scoreline_frequency")
    frequency = spark.read.parquet(table_path(folder, "scoreline_frequency"))
    write_table(scorelines.scoreline_report(read_table(spark, root, "scoreline_requests"), frequency), folder, "scoreline_report")
    write_table(scorelines.top_scorelines(frequency), folder, "top_scorelines")
    log = franchises.franchise_game_log(games, teams, known_seasons, aliases)
    write_table(franchises.franchise_season_stats(log), folder, "franchise_season_stats")
    stats = spark.read.parquet(table_path(folder, "franchise_season_stats"))
    write_table(franchises.team_profile(stats, teams, aliases), folder, "team_profile")
    write_table(franchises.regular_season_wins(stats), folder, "regular_season_wins")
    write_table(franchises.win_rate_by_season(stats), folder, "win_rate_by_season")

    editions = read_if_written(spark, f"{path}/published", PUBLISHED)
    number = 1 if editions is None else editions.agg(F.max("number")).first()[0] + 1
    spark.createDataFrame([(number, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{path}/published")
    return spark.read.parquet(table_path(folder, "team_profile"))

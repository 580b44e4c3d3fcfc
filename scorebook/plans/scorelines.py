"""Scoreline jobs: frequencies, top five, lookups, firsts, estimates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.operators import load as load_ops, margins, scorelines as ops
from scorebook.operators.feed import extract_games
from scorebook.plans.feed import extracted
from scorebook.session import job_dir
from scorebook.sources.tables import read_feed, read_page_status, read_table


def _games(spark, root):
    return read_table(spark, root, "games")


def scoreline_frequency(spark: SparkSession, root: str) -> DataFrame:
    return ops.scoreline_frequency(_games(spark, root))


def top_scorelines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_scorelines(ops.scoreline_frequency(_games(spark, root)), k)


@dataclass
class ScorelineAnswer:
    report: DataFrame
    top: DataFrame


def scoreline_answer(spark: SparkSession, root: str, k: int = 5) -> ScorelineAnswer:
    """Answers to every asked scoreline, with the k most common scorelines alongside."""
    frequency = ops.scoreline_frequency(_games(spark, root))
    return ScorelineAnswer(ops.scoreline_report(read_table(spark, root, "scoreline_requests"), frequency),
                           ops.top_scorelines(frequency, k))


def scoreline_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each asked scoreline happened, and whether never."""
    return scoreline_answer(spark, root).report


def scoreline_requests_asof(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Whether each asked scoreline had happened when it was asked, and in which latest game."""
    feed = extract_games(read_feed(spark, root), read_page_status(spark, root), seasons, with_date=True, with_landing=True)
    return ops.requests_as_of(read_table(spark, root, "scoreline_requests"), load_ops.valid_rows(feed))


def scoreline_matches(spark: SparkSession, root: str) -> DataFrame:
    return ops.scoreline_matches(read_table(spark, root, "scoreline_requests"), _games(spark, root),
                                 read_table(spark, root, "seasons"), read_table(spark, root, "teams"))


def feed_top_scorelines(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                        k: int = 5) -> DataFrame:
    """Top scorelines straight from the feed, over rows that pass the load rules."""
    valid = load_ops.valid_rows(extracted(spark, root, seasons))
    games = valid.select(F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"))
    return ops.top_scorelines(ops.scoreline_frequency(games), k)


def scorelines_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ops.scorelines_by_season(_games(spark, root), read_table(spark, root, "seasons"))


def top_scorelines_by_season(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_scorelines_by_season(
        ops.scorelines_by_season(_games(spark, root), read_table(spark, root, "seasons")), k)


def first_scorelines(spark: SparkSession, root: str) -> DataFrame:
    return ops.first_scorelines(_games(spark, root), read_table(spark, root, "seasons"))


def new_scorelines_by_season(spark: SparkSession, root: str) -> DataFrame:
    return ops.new_scorelines_by_season(scorelines_by_season(spark, root))


def scoreline_rarity_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """How often each scoreline occurred per decade, and how long it had not been seen by its end."""
    return ops.scoreline_rarity_by_decade(scorelines_by_season(spark, root))


def missing_scorelines(spark: SparkSession, root: str) -> DataFrame:
    """Scorelines that never happened although each of their scores did, with the games to expect."""
    return ops.missing_scorelines(scoreline_frequency(spark, root))


def summarise_margins(spark: SparkSession, root: str, path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Write the margin summaries of ``years`` (default: all seasons) below ``path`` and return all that are there.

    Summaries of other seasons stay as they are; the games of ``years`` alone are read.
    """
    seasons = read_table(spark, root, "seasons")
    if years is not None:
        seasons = seasons.filter(F.col("year").isin([int(y) for y in years]))
        ids = [r.season_id for r in seasons.select("season_id").collect()]  # two for each requested year
        games = _games(spark, root).filter(F.col("season_id").isin(ids))
    else:
        games = _games(spark, root)
    (margins.season_summaries(games, seasons).repartition("season_year").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if years is None else "dynamic").partitionBy("season_year").parquet(path))
    return spark.read.schema(margins.SUMMARY).parquet(path)


def margin_quantiles(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Estimated quantiles of the winning margin per season, decade and in all, from summaries written first."""
    path = summaries or job_dir(spark, "margin_quantiles", root) + "/summaries"
    return margins.margin_quantiles(summarise_margins(spark, root, path))


def approx_distinct_scorelines(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_scorelines(_games(spark, root))


def approx_top_scorelines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.approx_top_scorelines(_games(spark, root), k)

"""Quantiles of the winning margin from stored summaries.

A season's summary is a KLL sketch of its margins and the number of its games.
Sketches merge, so decades and the whole are answered without the games, and a
season is added or replaced on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorebook.operators.scorelines import with_season_year

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# keeps ranks within about 0.1 % of the number of games, far below the promised 1 %
SKETCH_SIZE = 4096
SUMMARY = "season_year int, games long, sketch binary"


def season_summaries(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """(season_year, games, sketch) of every season with games that one side won; repeated rows count."""
    won = with_season_year(games, seasons).filter(F.col("home_score") != F.col("away_score"))
    margin = F.abs(F.col("home_score").cast("long") - F.col("away_score"))
    return (won.withColumn("margin", margin).groupBy("season_year")
            .agg(F.count(F.lit(1)).alias("games"), F.expr(f"kll_sketch_agg_bigint(margin, {SKETCH_SIZE})").alias("sketch")))


def margin_quantiles(summaries: DataFrame) -> DataFrame:
    """Estimated quantiles per season, per decade and over all, from summaries alone.

    A quantile is a margin that occurred; its rank is off by at most 1 % of the games.
    """
    decade = F.col("season_year") - F.pmod("season_year", F.lit(10))
    levels = summaries.select("games", "sketch", F.explode(F.array(
        F.struct(F.lit("season").alias("level"), F.col("season_year").alias("period")),
        F.struct(F.lit("decade").alias("level"), decade.alias("period")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("int").alias("period")))).alias("of"))
    merged = levels.groupBy("of.level", "of.period").agg(
        F.sum("games").alias("games"), F.expr("kll_merge_agg_bigint(sketch)").alias("sketch"))
    return merged.select("level", "period", "games",
                         *[F.expr(f"kll_sketch_get_quantile_bigint(sketch, {q}D)").alias(name) for name, q in QUANTILES.items()])

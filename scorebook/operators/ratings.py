"""Strength of franchises within a season.

Ratings solve one equation for each franchise of a season:

    (2 + games) * rating = 1 + (wins - losses) / 2 + sum of the opponents' ratings over its games

Spark reduces the games to one row for each two franchises that met, so a season's
equations are as large as its set of clubs allows, however many games it has, and
one task solves them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

RATING = "season_year int, franchise string, games long, wins long, losses long, rating double"


def solved(own: np.ndarray, opponent: np.ndarray, met: np.ndarray, games: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ratings, by conjugate gradients: the equations are symmetric and positive definite."""
    def left(x: np.ndarray) -> np.ndarray:
        return (2 + games) * x - np.bincount(own, met * x[opponent], len(x))

    x = np.full(len(right), 0.5)
    rest = right - left(x)
    step, size = rest.copy(), rest @ rest
    for _ in range(10 * len(right) + 100):
        if size <= 1e-24 * (right @ right):
            break
        along = left(step)
        rate = size / (step @ along)
        x, rest = x + rate * step, rest - rate * along
        size, before = rest @ rest, size
        step = rest + size / before * step
    return x


def _season(pairs: pd.DataFrame) -> pd.DataFrame:
    own, names = pd.factorize(pairs["franchise"], sort=True)
    opponent = names.get_indexer(pairs["opponent"])
    games, wins, losses = (np.bincount(own, pairs[c], len(names)) for c in ("games", "wins", "losses"))
    rating = solved(own, opponent, pairs["games"].to_numpy(float), games, 1 + (wins - losses) / 2)
    return pd.DataFrame({"season_year": pairs["season_year"].iloc[0], "franchise": names, "games": games.astype("int64"),
                         "wins": wins.astype("int64"), "losses": losses.astype("int64"), "rating": rating})


def season_ratings(sided: DataFrame) -> DataFrame:
    """Rating, games, wins and losses per season and franchise, from games with both franchises.

    Games without a score, a season or a franchise, or of a franchise with itself, are left out; repeats count.
    """
    played = sided.filter(F.col("season_year").isNotNull() & (F.col("home_franchise") != F.col("away_franchise"))
                          & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    ahead = F.signum(F.col("home_score").cast("double") - F.col("away_score"))
    sides = F.explode(F.array(
        F.struct(F.col("home_franchise").alias("franchise"), F.col("away_franchise").alias("opponent"), ahead.alias("ahead")),
        F.struct(F.col("away_franchise").alias("franchise"), F.col("home_franchise").alias("opponent"), (-ahead).alias("ahead"))))
    pairs = (played.select("season_year", sides.alias("side")).select("season_year", "side.*")
             .groupBy("season_year", "franchise", "opponent")
             .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("ahead") > 0).alias("wins"),
                  F.count_if(F.col("ahead") < 0).alias("losses")))
    return pairs.groupBy("season_year").applyInPandas(_season, RATING)

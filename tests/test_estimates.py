"""Scoreline estimates stay within their stated error bounds."""

from collections import Counter

from pyspark.sql import functions as F

from scorebook.operators.scorelines import approx_distinct_scorelines, approx_top_scorelines


def skewed_games(spark, n=60000):
    ids = spark.range(0, n, numPartitions=6)
    home = F.when(F.col("id") % 3 == 0, F.lit(20)).otherwise((F.col("id") * 7919) % 53)
    away = F.when(F.col("id") % 3 == 0, F.lit(17)).otherwise((F.col("id") * 104729) % 47)
    return ids.select(F.col("id").alias("game_id"), home.cast("int").alias("home_score"),
                      F.when(F.col("id") % 101 == 0, None).otherwise(away).cast("int").alias("away_score"))


def test_approx_top_bounds(spark):
    games = skewed_games(spark)
    rows = games.filter("home_score is not null and away_score is not null").collect()
    exact = Counter((r.home_score, r.away_score) for r in rows)
    n = sum(exact.values())
    c5 = sorted(exact.values(), reverse=True)[4]
    top = approx_top_scorelines(games).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    for r in top:
        true = exact[(r.home_score, r.away_score)]
        assert abs(r.est_games - true) <= 0.005 * n
        assert true >= c5 - 0.01 * n
    assert (top[0].home_score, top[0].away_score) == (20, 17)


def test_approx_distinct_within_five_percent(spark):
    games = skewed_games(spark)
    exact = games.filter("home_score is not null and away_score is not null").select(
        "home_score", "away_score").distinct().count()
    estimate = approx_distinct_scorelines(games).first().estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_of_many_equal_scorelines(spark):
    games = spark.range(2700).select(F.col("id").alias("game_id"), (F.col("id") % 30).cast("int").alias("home_score"),
                                     (F.col("id") / 30 % 30).cast("int").alias("away_score"))
    top = approx_top_scorelines(games).collect()
    assert len(top) == 5 and all(r.est_games == 3 for r in top)

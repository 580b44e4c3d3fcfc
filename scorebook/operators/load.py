"""Validating extracted games and turning them into warehouse rows.

Rules are plain column predicates, so validation is a projection over the
batch, not a join. Keys: new teams and seasons get ids above the stored
maximum in natural-key order; games get ids above the stored maximum in feed
order. Games are numbered by ``number_rows``, which never gathers rows into one
task; the few new clubs and seasons of a load by a plain window. Lookups resolve
a name stored under several ids to the smallest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from scorebook.constants import ALLOWED_ROUNDS, SEASON_TYPES
from scorebook.functions.scores import is_digits, parse_kickoff, parse_score, score_ok
from scorebook.operators.sequence import number_rows


def _rules(columns: list[str]) -> list[tuple[str, Column, Column]]:
    """(rule, broken, offending value) for every load rule; dates are checked where rows carry them."""
    landed = F.col("landed_date")
    dated = [("date", landed.isNotNull() & parse_kickoff(landed).isNull(), landed)] if "landed_date" in columns else []
    return [
        ("season_year", F.col("season_year").isNull() | ~is_digits(F.col("season_year")), F.col("season_year")),
        ("season_type", ~F.col("season_type").isin(*SEASON_TYPES).eqNullSafe(F.lit(True)), F.col("season_type")),
        ("home_team", F.col("home_team").isNull(), F.col("home_team")),
        ("away_team", F.col("away_team").isNull(), F.col("away_team")),
        ("home_score", ~score_ok(F.col("home_score")), F.col("home_score")),
        ("away_score", ~score_ok(F.col("away_score")), F.col("away_score")),
        ("round", ~F.col("round_type").isin(*ALLOWED_ROUNDS).eqNullSafe(F.lit(True)), F.col("round_type")),
        *dated,
    ]


def passes_rules(columns: list[str]) -> Column:
    """True for an extracted row that breaks no load rule."""
    broken = F.lit(False)
    for _, bad, _ in _rules(columns):
        broken = broken | bad
    return ~broken


def load_rejects(extracted: DataFrame) -> DataFrame:
    """One row per broken rule of each extracted row: page_year, event_pos, rule, value."""
    checks = F.array(*[F.struct(F.lit(rule).alias("rule"), bad.alias("bad"), value.cast("string").alias("value"))
                       for rule, bad, value in _rules(extracted.columns)])
    # few rows are broken, so only those build their list of rules
    return (extracted.filter(~passes_rules(extracted.columns))
            .select("page_year", "event_pos", F.explode(F.filter(checks, lambda c: c["bad"])).alias("c"))
            .select("page_year", "event_pos", F.col("c.rule").alias("rule"), F.col("c.value").alias("value")))


def valid_rows(extracted: DataFrame) -> DataFrame:
    """Extracted rows that break no rule, with typed year and scores."""
    return (extracted.filter(passes_rules(extracted.columns))
            .withColumn("year", F.col("season_year").try_cast("int"))
            .withColumn("home_points", parse_score(F.col("home_score")))
            .withColumn("away_points", parse_score(F.col("away_score"))))


def max_id(df: DataFrame, column: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def new_teams(valid: DataFrame, stored_teams: DataFrame) -> DataFrame:
    """Club names of valid rows not stored yet (exact text), numbered above the stored maximum."""
    names = valid.select(F.explode(F.array("home_team", "away_team")).alias("name")).distinct()
    fresh = names.join(stored_teams.select("name"), "name", "left_anti")
    start = max_id(stored_teams, "team_id") + 1
    return fresh.select((F.row_number().over(Window.orderBy("name")) + (start - 1)).cast("long").alias("team_id"), "name")


def new_seasons(valid: DataFrame, stored_seasons: DataFrame) -> DataFrame:
    """(year, type) pairs of valid rows not stored yet, numbered above the stored maximum."""
    pairs = valid.select("year", F.col("season_type").alias("type")).distinct()
    fresh = pairs.join(stored_seasons.select("year", "type"), ["year", "type"], "left_anti")
    start = max_id(stored_seasons, "season_id") + 1
    number = F.row_number().over(Window.orderBy("year", "type"))
    return fresh.select((number + (start - 1)).cast("long").alias("season_id"), "year", "type")


def team_keys(teams: DataFrame) -> DataFrame:
    """Name -> smallest team id stored under it."""
    return teams.groupBy("name").agg(F.min("team_id").alias("team_id"))


def season_keys(seasons: DataFrame) -> DataFrame:
    """(year, type) -> smallest season id stored under it."""
    return seasons.groupBy("year", "type").agg(F.min("season_id").alias("season_id"))


def resolve_games(valid: DataFrame, teams: DataFrame, seasons: DataFrame, first_game_id: int) -> DataFrame:
    """Warehouse game rows for valid extracted rows, numbered in feed order.

    Dimension lookups are equi-joins; adaptive execution broadcasts them when
    their measured size is small and falls back to a shuffle join otherwise.
    Games are dated by ``landed_date`` where rows carry it, and else 1970-01-01
    00:00 UTC. Rows alike in feed order follow the remaining columns.
    """
    undated = F.timestamp_seconds(F.lit(0))
    date = F.coalesce(parse_kickoff(F.col("landed_date")), undated) if "landed_date" in valid.columns else undated
    games = valid.select("season_year", "year", "season_type", "page_year", "event_pos", "home_team", "away_team",
                         "home_points", "away_points", date.alias("date"), "week", "round_type")
    # every name and season of a valid row is stored by now, so the lookups neither drop nor repeat numbered games
    numbered = number_rows(games, [
        "season_year", "page_year", "event_pos", "season_type", "home_team", "away_team", "home_points",
        "away_points", "date", "week", "round_type"], name="game_id", start=first_game_id)
    tk = team_keys(teams)
    home = tk.select(F.col("name").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = tk.select(F.col("name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    sk = season_keys(seasons).withColumnRenamed("type", "season_type")
    resolved = numbered.join(sk, ["year", "season_type"]).join(home, "home_team").join(away, "away_team")
    return resolved.select(
        "game_id", "season_id", "home_team_id", "away_team_id",
        F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"),
        "date", "week", F.col("round_type").alias("round"))

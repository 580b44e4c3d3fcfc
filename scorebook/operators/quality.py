"""Warehouse integrity checks: the schema's rules, run as jobs that return offenders.

Parquet does not enforce NOT NULL, CHECK, UNIQUE or FOREIGN KEY clauses, so each
rule is a query. Unique keys are a grouped count (partial aggregation keeps a
hot key cheap); foreign keys are anti joins against the dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from scorebook.constants import ALLOWED_ROUNDS, SEASON_TYPES


def _violations(df: DataFrame, table: str, id_col: str, rules: list[tuple[str, object]]) -> DataFrame:
    checks = F.array(*[F.struct(F.lit(rule).alias("rule"), bad.alias("bad")) for rule, bad in rules])
    return (df.select(F.col(id_col).cast("long").alias("row_id"),
                      F.explode(F.filter(checks, lambda c: c["bad"])).alias("c"))
            .select(F.lit(table).alias("table_name"), "row_id", F.col("c.rule").alias("rule")))


def check_row_rules(games: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Rows breaking a not-null or allowed-value rule: (table_name, row_id, rule), distinct."""
    def not_in(c, values):
        return ~c.isin(*values).eqNullSafe(F.lit(True))

    parts = [
        _violations(seasons, "seasons", "season_id", [
            ("year", F.col("year").isNull()),
            ("type", not_in(F.col("type"), SEASON_TYPES)),
        ]),
        _violations(teams, "teams", "team_id", [("name", F.col("name").isNull())]),
        _violations(games, "games", "game_id", [
            ("season_id", F.col("season_id").isNull()),
            ("home_team_id", F.col("home_team_id").isNull()),
            ("away_team_id", F.col("away_team_id").isNull()),
            ("round", not_in(F.col("round"), ALLOWED_ROUNDS)),
        ]),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _duplicates(df: DataFrame, table: str, key: str, value) -> DataFrame:
    return (df.select(value.alias("key_value")).filter(F.col("key_value").isNotNull())
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "key_value", "rows"))


def check_unique_keys(games: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Unique-key values held by more than one stored row, with how many rows hold them."""
    year_type = F.when(F.col("year").isNotNull() & F.col("type").isNotNull(),
                       F.concat_ws("|", F.col("year").cast("string"), F.col("type")))
    parts = [
        _duplicates(games, "games", "game_id", F.col("game_id").cast("string")),
        _duplicates(teams, "teams", "team_id", F.col("team_id").cast("string")),
        _duplicates(teams, "teams", "name", F.col("name")),
        _duplicates(seasons, "seasons", "season_id", F.col("season_id").cast("string")),
        _duplicates(seasons, "seasons", "year_type", year_type),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(games: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Games pointing to a season or team that does not exist: (game_id, column_name, value)."""
    season_ids = seasons.select(F.col("season_id").alias("value")).distinct()
    team_ids = teams.select(F.col("team_id").alias("value")).distinct()
    refs = games.select("game_id", F.explode(F.array(
        F.struct(F.lit("season_id").alias("column_name"), F.col("season_id").alias("value")),
        F.struct(F.lit("home_team_id").alias("column_name"), F.col("home_team_id").alias("value")),
        F.struct(F.lit("away_team_id").alias("column_name"), F.col("away_team_id").alias("value")),
    )).alias("r")).select("game_id", "r.column_name", "r.value").filter(F.col("value").isNotNull())
    dangling_season = refs.filter(F.col("column_name") == "season_id").join(season_ids, "value", "left_anti")
    dangling_team = refs.filter(F.col("column_name") != "season_id").join(team_ids, "value", "left_anti")
    return (dangling_season.unionByName(dangling_team)
            .select("game_id", "column_name", "value").distinct())


GAME_VALUES = ["season_year", "season_type", "home_team", "away_team", "week", "home_score", "away_score", "round"]


def count_differences(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Games (by ``GAME_VALUES``, nulls alike) that one side holds more often than the other, with both numbers.

    One aggregate over both sides: rows of common games collapse before they are shuffled.
    """
    sides = [side.select(*GAME_VALUES, F.lit(int(side is feed)).alias("_feed")) for side in (feed, stored)]
    return (sides[0].unionByName(sides[1]).groupBy(*GAME_VALUES)
            .agg(F.count_if(F.col("_feed") == 1).alias("feed_games"), F.count_if(F.col("_feed") == 0).alias("stored_games"))
            .filter(F.col("feed_games") != F.col("stored_games")))


def games_with_subtotals(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Games by season year, season type and round, with every subtotal, from one scan.

    The flags tell a column that a row sums over from one whose value is not known.
    """
    known = seasons.select("season_id", F.col("year").alias("season_year"), F.col("type").alias("season_type"))
    summed = {"all_years": "season_year", "all_types": "season_type", "all_rounds": "round"}
    return (games.join(known, "season_id", "left").cube("season_year", "season_type", "round")
            .agg(*[(F.grouping(c) == 1).alias(flag) for flag, c in summed.items()], F.count(F.lit(1)).alias("games")))


def cascade_delete(games: DataFrame, seasons: DataFrame, years) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove seasons of the given years and every game of a removed season.

    Returns (kept seasons, kept games, removed games). Games whose season id
    matches no season stay.
    """
    years = [int(y) for y in years]
    removed_ids = seasons.filter(F.col("year").isin(years)).select("season_id").distinct()
    kept_seasons = seasons.filter(~F.col("year").isin(years) | F.col("year").isNull())
    removed_games = games.join(removed_ids, "season_id", "left_semi")
    kept_games = games.join(removed_ids, "season_id", "left_anti")
    return kept_seasons, kept_games, removed_games


def cascade_delete_teams(games: DataFrame, teams: DataFrame, names) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove teams stored under exactly these names and every game they played in.

    Returns (kept teams, kept games, removed games). Games whose team id matches
    no team stay unless their other side is removed.
    """
    chosen = F.col("name").isin(*names).eqNullSafe(F.lit(True))
    ids = teams.filter(chosen).select("team_id").distinct()
    home = ids.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("_home"))
    away = ids.select(F.col("team_id").alias("away_team_id"), F.lit(True).alias("_away"))
    marked = games.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    gone = F.coalesce("_home", "_away", F.lit(False))
    return (teams.filter(~chosen), marked.filter(~gone).select(*games.columns),
            marked.filter(gone).select(*games.columns))


def repaired(games: DataFrame, teams: DataFrame,
             seasons: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Tables that meet the schema again: (games, teams, seasons, quarantined games).

    Teams of one name and seasons of one year and type become the one with the
    smallest id, and games follow. Games that still point nowhere or have no
    allowed round are quarantined as they were stored, with ``broken_rules``.
    Games then equal in all but their id become the one with the smallest id.
    """
    typed = seasons.filter(F.col("year").isNotNull() & F.col("type").isin(*SEASON_TYPES))
    kept_seasons = typed.groupBy("year", "type").agg(F.min("season_id").alias("season_id"))
    kept_teams = teams.filter(F.col("name").isNotNull()).groupBy("name").agg(F.min("team_id").alias("team_id"))
    season = (typed.join(kept_seasons.withColumnRenamed("season_id", "_season"), ["year", "type"])
              .groupBy("season_id").agg(F.min("_season").alias("_season")))
    team = (teams.join(kept_teams.withColumnRenamed("team_id", "_team"), "name")
            .groupBy("team_id").agg(F.min("_team").alias("_team")))
    checked = (games.join(season, "season_id", "left")
               .join(team.toDF("home_team_id", "_home"), "home_team_id", "left")
               .join(team.toDF("away_team_id", "_away"), "away_team_id", "left"))
    broken = F.array_compact(F.array(
        F.when(F.col("_season").isNull(), F.lit("season_id")),
        F.when(F.col("_home").isNull(), F.lit("home_team_id")),
        F.when(F.col("_away").isNull(), F.lit("away_team_id")),
        F.when(~F.col("round").isin(*ALLOWED_ROUNDS).eqNullSafe(F.lit(True)), F.lit("round"))))
    checked = checked.withColumn("broken_rules", broken)
    sound = checked.filter(F.size("broken_rules") == 0).withColumns(
        {"season_id": F.col("_season"), "home_team_id": F.col("_home"), "away_team_id": F.col("_away")})
    body = [c for c in games.columns if c != "game_id"]
    kept_games = sound.groupBy(*body).agg(F.min("game_id").alias("game_id")).select(*games.columns)
    quarantined = checked.filter(F.size("broken_rules") > 0).select(*games.columns, "broken_rules")
    return kept_games, kept_teams.select(*teams.columns), kept_seasons.select(*seasons.columns), quarantined


def duplicate_games(games: DataFrame) -> DataFrame:
    """Games stored more than once under different ids (equal in every other column)."""
    body = [c for c in games.columns if c != "game_id"]
    return (games.groupBy(*body)
            .agg(F.min("game_id").alias("first_game_id"), F.count_distinct("game_id").alias("copies"))
            .filter(F.col("copies") > 1)
            .select("first_game_id", "copies", *body))

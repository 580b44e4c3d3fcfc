"""Franchise statistics across club renames.

A franchise is a raw club name after one whole-name alias replacement. All team
statistics start from the franchise game log: one row per stored game and
distinct franchise taking part, with the season year, round and a win flag.
Statistics are grouped aggregates over that log; per-season figures are
aggregated once and reused, and nothing is computed with a window partitioned
by franchise, so a club that plays a tenth of all games does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from scorebook.constants import PLAYOFF_ROUNDS, REGULAR_SEASON, SUPER_BOWL
from scorebook.functions.scores import parse_kickoff
from scorebook.functions.text import folded, year_list
from scorebook.operators.running import over_last_rows
from scorebook.operators.sequence import number_within_groups


def franchise_map(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """team_id -> (raw_name, franchise): an exact alias match replaces the name, once."""
    alias = aliases.select(F.col("name").alias("raw_name"), F.col("franchise").alias("_alias"))
    named = teams.select("team_id", F.col("name").alias("raw_name"))
    return (named.join(alias, "raw_name", "left")
            .select("team_id", "raw_name", F.coalesce("_alias", "raw_name").alias("franchise")))


def sided_games(games: DataFrame, teams: DataFrame, seasons: DataFrame, aliases: DataFrame) -> DataFrame:
    """Games with season year and both sides' raw names and franchises (nulls when unknown).

    Games look up clubs and aliases one after the other, not a joined map of both: Spark
    takes a join to be far larger than its sides and would shuffle all games by club,
    most of them to the task of a club that plays often.
    """
    years = seasons.select("season_id", F.col("year").alias("season_year"))
    sided = games.join(years, "season_id", "left")
    for side in ("home", "away"):
        names = teams.select(F.col("team_id").alias(f"{side}_team_id"), F.col("name").alias(f"{side}_raw"))
        renamed = aliases.select(F.col("name").alias(f"{side}_raw"), F.col("franchise").alias("_alias"))
        sided = (sided.join(names, f"{side}_team_id", "left").join(renamed, f"{side}_raw", "left")
                 .withColumn(f"{side}_franchise", F.coalesce("_alias", f"{side}_raw")).drop("_alias"))
    return sided


def _side_won(home: bool):
    if home:
        return F.col("home_score") > F.col("away_score")
    return F.col("away_score") > F.col("home_score")


def franchise_game_log(games: DataFrame, teams: DataFrame, seasons: DataFrame, aliases: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored game and distinct franchise taking part, with a 0/1 win flag.

    A game with one franchise on both sides gives one row, won unless tied or unscored.
    """
    return (per_franchise(sided_games(games, teams, seasons, aliases))
            .select("game_id", "franchise", "season_year", "round", "win", *extra))


def per_franchise(sided: DataFrame) -> DataFrame:
    """Games with ``home_franchise`` and ``away_franchise`` as one row per distinct franchise, with ``win``."""
    sides = F.array_distinct(F.filter(F.array("home_franchise", "away_franchise"), lambda f: f.isNotNull()))
    log = sided.select("*", F.explode(sides).alias("franchise"))
    won = ((F.col("franchise") == F.col("home_franchise")) & _side_won(True)) | \
          ((F.col("franchise") == F.col("away_franchise")) & _side_won(False))
    return log.withColumn("win", F.when(won, 1).otherwise(0))


def dated_franchise_log(valid: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per dated, scored feed game and distinct franchise; a game landed twice counts once.

    ``valid`` holds feed rows that pass the load rules, with ``landed_date``.
    """
    games = valid.select(parse_kickoff(F.col("landed_date")).alias("kickoff"), "home_team", "away_team",
                         F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"))
    return _by_franchise(games.dropna(subset=["kickoff", "home_score", "away_score"]).distinct(), aliases)


def _by_franchise(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Games with raw names and scores as one row per distinct franchise."""
    home = aliases.select(F.col("name").alias("home_team"), F.col("franchise").alias("_home"))
    away = aliases.select(F.col("name").alias("away_team"), F.col("franchise").alias("_away"))
    named = games.join(home, "home_team", "left").join(away, "away_team", "left")
    return per_franchise(named.withColumn("home_franchise", F.coalesce("_home", "home_team"))
                         .withColumn("away_franchise", F.coalesce("_away", "away_team")))


GAME_ORDER = ["kickoff", "home_team", "away_team", "home_score", "away_score"]


def franchise_form(log: DataFrame, games: int = 10) -> DataFrame:
    """Every game of ``dated_franchise_log`` with its franchise's wins in the last ``games`` games, this one included.

    Seasons and renames don't start the count anew; the first games of a franchise
    have fewer before them (``last_games``).
    """
    sums = {"last_games": F.count(F.lit(1)), "last_wins": F.sum("win")}
    return (over_last_rows(log.select("franchise", "win", *GAME_ORDER), ["franchise"], GAME_ORDER, games, sums, "game_no")
            .select("franchise", "game_no", "kickoff", "home_team", "away_team", "win", "last_games", "last_wins"))


def schedule_conflicts(valid: DataFrame, aliases: DataFrame, hours: int = 72) -> DataFrame:
    """Games of a franchise less than ``hours`` apart from another of its games, with the nearest one.

    ``valid`` holds feed rows that pass the load rules, with ``landed_date``. Games
    alike in kickoff and names are one. Kickoffs are counted first; each count then
    goes to the time bin it is in and to those beside it, where a sliding frame
    finds all that are near. Kickoffs have whole minutes, so a frame has at most
    two rows for every minute of ``hours``, however many games there are.
    """
    games = (valid.select(parse_kickoff(F.col("landed_date")).alias("kickoff"), "home_team", "away_team",
                          F.lit(None).cast("int").alias("home_score"), F.lit(None).cast("int").alias("away_score"))
             .filter(F.col("kickoff").isNotNull()).distinct())
    played = _by_franchise(games, aliases).select("franchise", "kickoff", "home_team", "away_team")
    seconds, width = F.unix_seconds("kickoff"), hours * 3600
    counts = (played.groupBy("franchise", "kickoff").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("second", seconds).withColumn("own", F.floor(F.col("second") / width))
              .withColumn("bin", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1))))
    by_time = Window.partitionBy("franchise", "bin").orderBy("second")
    before, after = F.lag("second").over(by_time), F.lead("second").over(by_time)
    near = F.sum("n").over(by_time.rangeBetween(1 - width, width - 1)) - 1
    nearest = (F.when(F.col("n") > 1, F.col("second"))
               .when(after.isNull() | (F.col("second") - before <= after - F.col("second")), before).otherwise(after))
    found = (counts.select("franchise", "kickoff", "own", "bin", near.alias("conflicts"),
                           F.timestamp_seconds(nearest).alias("nearest_kickoff"))
             .filter((F.col("own") == F.col("bin")) & (F.col("conflicts") > 0)))
    return played.join(found, ["franchise", "kickoff"]).select(
        "franchise", "kickoff", "home_team", "away_team", "conflicts", "nearest_kickoff")


def longest_win_streaks(log: DataFrame) -> DataFrame:
    """Longest run of wins per franchise by kickoff, the earliest of equally long ones.

    A win's place among all games less its place among the wins is the number of
    games not won before it, which all wins of one streak share. Both places come
    from distributed numberings, so a club with most of the games is no single task.
    """
    games = number_within_groups(log.select("franchise", "win", *GAME_ORDER), ["franchise"], GAME_ORDER, "_game")
    wins = number_within_groups(games.filter(F.col("win") == 1).select("franchise", "kickoff", "_game"),
                                ["franchise"], ["_game"], "_win")
    streaks = (wins.groupBy("franchise", (F.col("_game") - F.col("_win")).alias("_not_won"))
               .agg(F.count(F.lit(1)).alias("wins"), F.min("kickoff").alias("first_win"),
                    F.max("kickoff").alias("last_win")))
    best = F.max(F.struct("wins", (-F.col("_not_won")).alias("_earliest"), "first_win", "last_win"))
    return (streaks.groupBy("franchise").agg(best.alias("_best"))
            .select("franchise", "_best.wins", "_best.first_win", "_best.last_win"))


def _count(cond=None):
    return F.count(F.lit(1)) if cond is None else F.count_if(cond)


def _wins(cond=None):
    return F.sum("win") if cond is None else F.sum(F.when(cond, F.col("win")).otherwise(0))


def franchise_season_stats(log: DataFrame) -> DataFrame:
    """Per (franchise, season_year), null years included: every count the reports need."""
    regular = F.col("round") == REGULAR_SEASON
    super_bowl = F.col("round") == SUPER_BOWL
    playoff = F.col("round").isin(*PLAYOFF_ROUNDS)
    return log.groupBy("franchise", "season_year").agg(
        _count().alias("games"), _wins().alias("wins"),
        _count(regular).alias("regular_games"), _wins(regular).alias("regular_wins"),
        _count(super_bowl).alias("super_bowl_games"), _wins(super_bowl).alias("super_bowl_wins"),
        _count(playoff).alias("playoff_games"), _wins(playoff).alias("playoff_wins"))


def franchise_totals(log: DataFrame) -> DataFrame:
    """Games and wins per franchise over all seasons and rounds."""
    return log.groupBy("franchise").agg(_count().alias("games"), F.sum("win").cast("long").alias("wins"))


def regular_season_wins(season_stats: DataFrame) -> DataFrame:
    """Regular Season wins per franchise and season (the round decides, not the season type)."""
    rows = season_stats.filter((F.col("regular_games") > 0) & F.col("season_year").isNotNull())
    return rows.select("franchise", "season_year", F.col("regular_wins").cast("long").alias("wins"))


def _best_season():
    """Aggregate of season stats: most regular-season wins, then the earliest season (null without any)."""
    return F.max(F.when(F.col("season_year").isNotNull() & (F.col("regular_games") > 0),
                        F.struct(F.col("regular_wins"), (-F.col("season_year")).alias("neg_year"))))


def best_season(season_stats: DataFrame) -> DataFrame:
    """Season with most regular-season wins per franchise, the earliest on a tie."""
    return (season_stats.groupBy("franchise").agg(_best_season().alias("_best"))
            .select("franchise", (-F.col("_best.neg_year")).cast("int").alias("best_season"),
                    F.col("_best.regular_wins").cast("long").alias("best_season_wins")))


def win_rate_by_season(season_stats: DataFrame) -> DataFrame:
    """Share of games won per franchise and season, over all rounds."""
    rows = season_stats.filter(F.col("season_year").isNotNull())
    return rows.select("franchise", "season_year", (F.col("wins") / F.col("games")).cast("double").alias("win_rate"))


def season_win_rate_per_game(log: DataFrame) -> DataFrame:
    """Every log row with its franchise's win rate for that season (null without a season).

    Aggregate-then-join rather than a window over (franchise, season): the
    aggregate is partial map-side and the join can broadcast or split skew.
    """
    rates = win_rate_by_season(franchise_season_stats(log)).withColumnRenamed("win_rate", "win_percentage")
    return (log.join(rates, ["franchise", "season_year"], "left")
            .select("game_id", "franchise", "season_year", "win", "win_percentage"))


def _years_repeated(count_col: str):
    """Season years repeated as often as ``count_col`` says, ascending, as joined text."""
    listed = F.when(F.col("season_year").isNotNull() & (F.col(count_col) > 0),
                    F.array_repeat(F.col("season_year"), F.col(count_col).cast("int")))
    return year_list(F.flatten(F.filter(F.collect_list(listed), lambda a: a.isNotNull())))


def super_bowl_appearances(season_stats: DataFrame) -> DataFrame:
    """Super Bowl games per franchise with their season years (repeats repeated)."""
    return (season_stats.groupBy("franchise")
            .agg(F.sum("super_bowl_games").cast("long").alias("appearances"),
                 _years_repeated("super_bowl_games").alias("years"))
            .filter(F.col("appearances") > 0))


def super_bowl_wins(season_stats: DataFrame) -> DataFrame:
    """Super Bowl wins per franchise with their season years."""
    return (season_stats.groupBy("franchise")
            .agg(F.sum("super_bowl_wins").cast("long").alias("wins"),
                 _years_repeated("super_bowl_wins").alias("years"))
            .filter(F.col("wins") > 0))


def playoff_record(season_stats: DataFrame) -> DataFrame:
    """Playoff games and wins per franchise (Wild Card to Super Bowl; Pro Bowl excluded)."""
    return season_stats.groupBy("franchise").agg(
        F.sum("playoff_games").cast("long").alias("playoff_games"),
        F.sum("playoff_wins").cast("long").alias("playoff_wins"))


def franchise_season_summary(season_stats: DataFrame) -> DataFrame:
    """One row per franchise and known season: games, wins, regular-season games and wins, rate."""
    return (season_stats.filter(F.col("season_year").isNotNull())
            .select("franchise", "season_year", F.col("games").cast("long"), F.col("wins").cast("long"),
                    F.col("regular_games").cast("long"), F.col("regular_wins").cast("long"),
                    (F.col("wins") / F.col("games")).cast("double").alias("win_rate")))


def franchise_names(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Franchises of stored club names, with how many distinct raw names map to each."""
    return (franchise_map(teams, aliases).groupBy("franchise")
            .agg(F.count_distinct("raw_name").alias("raw_names")))


def franchise_display_name(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Name shown for a franchise: the raw name of its smallest team id."""
    return (franchise_map(teams, aliases).groupBy("franchise")
            .agg(F.min_by("raw_name", "team_id").alias("display_name")))


def team_profile(season_stats: DataFrame, teams: DataFrame, aliases: DataFrame,
                 franchise: str | None = None) -> DataFrame:
    """Profile of every franchise of any stored club name, with or without games."""
    totals = season_stats.groupBy("franchise").agg(
        F.sum("games").cast("long").alias("games"), F.sum("wins").cast("long").alias("wins"),
        F.sum("super_bowl_games").cast("long").alias("super_bowl_appearances"),
        _years_repeated("super_bowl_games").alias("super_bowl_years"),
        F.sum("super_bowl_wins").cast("long").alias("super_bowl_wins"),
        _years_repeated("super_bowl_wins").alias("super_bowl_win_years"),
        F.sum("playoff_games").cast("long").alias("playoff_games"),
        F.sum("playoff_wins").cast("long").alias("playoff_wins"),
        _best_season().alias("_best"))
    names = franchise_display_name(teams, aliases)
    if franchise is not None:
        names = names.filter(F.col("franchise") == franchise)
        totals = totals.filter(F.col("franchise") == franchise)
    out = names.join(totals, "franchise", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "franchise", "display_name",
        F.coalesce("games", zero).alias("games"), F.coalesce("wins", zero).alias("wins"),
        (-F.col("_best.neg_year")).cast("int").alias("best_season"),
        F.col("_best.regular_wins").cast("long").alias("best_season_wins"),
        F.coalesce("super_bowl_appearances", zero).alias("super_bowl_appearances"),
        F.coalesce("super_bowl_years", F.lit("")).alias("super_bowl_years"),
        F.coalesce("super_bowl_wins", zero).alias("super_bowl_wins"),
        F.coalesce("super_bowl_win_years", F.lit("")).alias("super_bowl_win_years"),
        F.coalesce("playoff_games", zero).alias("playoff_games"),
        F.coalesce("playoff_wins", zero).alias("playoff_wins"))


def head_to_head(sided: DataFrame) -> DataFrame:
    """All-time record of every pair of different franchises that met."""
    rows = sided.filter(F.col("home_franchise").isNotNull() & F.col("away_franchise").isNotNull()
                        & (F.col("home_franchise") != F.col("away_franchise")))
    home_is_a = F.col("home_franchise") < F.col("away_franchise")
    home_won, away_won = _side_won(True), _side_won(False)
    a_won = F.when(home_is_a, home_won).otherwise(away_won)
    b_won = F.when(home_is_a, away_won).otherwise(home_won)
    return (rows.groupBy(F.least("home_franchise", "away_franchise").alias("franchise_a"),
                         F.greatest("home_franchise", "away_franchise").alias("franchise_b"))
            .agg(F.count(F.lit(1)).alias("games"), F.count_if(a_won).alias("a_wins"),
                 F.count_if(b_won).alias("b_wins"))
            .withColumn("other", F.col("games") - F.col("a_wins") - F.col("b_wins")))


def franchise_rename_history(sided: DataFrame) -> DataFrame:
    """Raw names each franchise played under, with first and last season and games."""
    rows = sided.filter(F.col("season_year").isNotNull())
    sides = F.array_distinct(F.filter(F.array(
        F.struct(F.col("home_franchise").alias("franchise"), F.col("home_raw").alias("raw_name")),
        F.struct(F.col("away_franchise").alias("franchise"), F.col("away_raw").alias("raw_name"))),
        lambda s: s["raw_name"].isNotNull()))
    return (rows.select("season_year", F.explode(sides).alias("s"))
            .groupBy(F.col("s.franchise").alias("franchise"), F.col("s.raw_name").alias("raw_name"))
            .agg(F.min("season_year").alias("first_season"), F.max("season_year").alias("last_season"),
                 F.count(F.lit(1)).alias("games")))


def super_bowl_champions(sided: DataFrame) -> DataFrame:
    """Every stored Super Bowl game with both franchises and the winner (null on a tie)."""
    winner = F.when(_side_won(True), F.col("home_franchise")).when(_side_won(False), F.col("away_franchise"))
    return (sided.filter(F.col("round") == SUPER_BOWL)
            .select("game_id", "season_year", "home_franchise", "away_franchise",
                    "home_score", "away_score", winner.alias("winner")))


def team_name_near_misses(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Stored names equal to an alias name or franchise only after folding case and punctuation."""
    alias_texts = (aliases.select(F.explode(F.array("name", "franchise")).alias("alias_text"))
                   .filter(F.col("alias_text").isNotNull()).distinct()
                   .withColumn("_key", folded(F.col("alias_text"))))
    names = (teams.select("name").filter(F.col("name").isNotNull()).distinct()
             .withColumn("_key", folded(F.col("name"))))
    return (names.join(alias_texts, "_key").filter(F.col("name") != F.col("alias_text"))
            .select("name", "alias_text"))

"""Scoreline statistics: frequencies, top-k, lookups, first occurrences, estimates.

A scoreline is the ordered pair (home_score, away_score): 20-17 and 17-20 differ.
Games with a null score have no scoreline. Every count is a grouped aggregate,
so map-side partial aggregation collapses repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from scorebook.functions.scores import parse_kickoff
from scorebook.functions.text import match_line, scoreline_label
from scorebook.operators.running import so_far

SCORES = ["home_score", "away_score"]


def scored(games: DataFrame) -> DataFrame:
    return games.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def scoreline_frequency(games: DataFrame) -> DataFrame:
    """Games per ordered scoreline, null scores left out."""
    return scored(games).groupBy(*SCORES).agg(F.count(F.lit(1)).alias("games"))


def top_scorelines(frequency: DataFrame, k: int = 5) -> DataFrame:
    """The k scorelines with most games; ties by home then away score, ascending.

    orderBy + limit plans as a distributed top-k (each task keeps k rows).
    """
    top = frequency.orderBy(F.desc("games"), F.asc("home_score"), F.asc("away_score")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("games"), F.asc("home_score"), F.asc("away_score")))
    return top.select(rank.cast("int").alias("rank"), *SCORES, "games",
                      scoreline_label(F.col("home_score"), F.col("away_score"), F.col("games")).alias("label"))


def scoreline_report(requests: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each asked scoreline with its number of games and whether it never happened."""
    joined = requests.join(frequency, SCORES, "left")
    occurrences = F.coalesce(F.col("games"), F.lit(0)).cast("long")
    return joined.select("request_id", *SCORES, occurrences.alias("occurrences"),
                         (occurrences == 0).alias("never_happened"))


def requests_as_of(requests: DataFrame, valid: DataFrame) -> DataFrame:
    """Each request answered from the feed rows that had landed when it was asked.

    ``valid`` holds feed rows that pass the load rules, with ``landed_date``,
    ``event_id`` and ``landed_at``. Landings and requests of a scoreline are put into
    one order of time and the number of games and the latest one run along it, so a
    request meets only the state just before it, however many games or requests its
    scoreline has. The latest game is that with the latest kickoff, an unknown one
    ranking lowest, then by home and away name.
    """
    rows = scored(valid.select(
        F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"), "event_id",
        F.col("landed_at").alias("at"), F.struct(parse_kickoff(F.col("landed_date")).alias("kickoff"),
                                                 "home_team", "away_team").alias("game")))
    # an event counts from its first landing with the scoreline; later landings can still bring a later game
    first = rows.groupBy(*SCORES, "event_id").agg(F.min("at").alias("at"))
    landings = (rows.groupBy(*SCORES, "at").agg(F.max("game").alias("game")).withColumn("new", F.lit(0).cast("long"))
                .unionByName(first.groupBy(*SCORES, "at").agg(F.count(F.lit(1)).alias("new")), allowMissingColumns=True))
    asked = requests.select("request_id", *SCORES, F.col("asked_at").alias("at"), F.lit(True).alias("asked"))
    both = landings.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    answered = so_far(both, SCORES, ["at", "asked", "request_id"], sums={"games": "new"}, highest={"latest": "game"})
    return answered.filter("asked").select(
        "request_id", *SCORES, F.col("at").alias("asked_at"), (F.col("games") > 0).alias("happened"), "games",
        F.col("latest.kickoff").alias("last_kickoff"), "latest.home_team", "latest.away_team")


def scoreline_matches(requests: DataFrame, games: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Every stored game whose scoreline was asked for, with season year, raw names and a line."""
    asked = requests.select(*SCORES).distinct()
    hits = scored(games).join(asked, SCORES, "left_semi")
    wide = games_wide(hits, seasons, teams)
    line = match_line(F.col("season_year"), F.col("home_team"), F.col("home_score"),
                      F.col("away_score"), F.col("away_team"))
    return wide.select("game_id", "season_year", "home_team", "away_team", *SCORES, line.alias("line"))


def games_wide(games: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Games with their season year and raw club names; unknown ids give nulls, games stay."""
    years = seasons.select("season_id", F.col("year").alias("season_year"))
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_team"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_team"))
    return (games.join(years, "season_id", "left").join(home, "home_team_id", "left")
            .join(away, "away_team_id", "left"))


def with_season_year(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Games whose season exists, with its year (inner join)."""
    return games.join(seasons.select("season_id", F.col("year").alias("season_year")), "season_id")


def scorelines_by_season(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Games per season year and scoreline; unknown seasons and null scores left out."""
    return (with_season_year(scored(games), seasons)
            .groupBy("season_year", *SCORES).agg(F.count(F.lit(1)).alias("games")))


def top_scorelines_by_season(by_season: DataFrame, k: int = 5) -> DataFrame:
    """The k most common scorelines of every season (window top-k per season)."""
    rank = F.row_number().over(Window.partitionBy("season_year")
                               .orderBy(F.desc("games"), F.asc("home_score"), F.asc("away_score")))
    return (by_season.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("season_year", "rank", *SCORES, "games"))


def first_scorelines(games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Season each scoreline first happened in, its first game there, and its total games.

    One aggregate: the smallest (season_year, game_id) pair gives both firsts.
    """
    rows = with_season_year(scored(games), seasons)
    agg = rows.groupBy(*SCORES).agg(F.min(F.struct("season_year", "game_id")).alias("_first"),
                                    F.count(F.lit(1)).alias("games"))
    return agg.select(*SCORES, F.col("_first.season_year").alias("first_season"),
                      F.col("_first.game_id").alias("first_game_id"), "games")


def new_scorelines_by_season(by_season: DataFrame) -> DataFrame:
    """Per season: scorelines seen for the first time, and distinct scorelines seen so far.

    Works on the counts of ``scorelines_by_season``: a scoreline has at most one
    row per season there, and the running total covers one row per season.
    """
    first_season = F.min("season_year").over(Window.partitionBy(*SCORES))
    per_year = (by_season.select("season_year", (F.col("season_year") == first_season).alias("_new"))
                .groupBy("season_year").agg(F.count_if("_new").alias("new_scorelines")))
    to_date = F.sum("new_scorelines").over(Window.orderBy("season_year")
                                           .rowsBetween(Window.unboundedPreceding, 0))
    return per_year.select("season_year", "new_scorelines", to_date.alias("scorelines_to_date"))


def scoreline_rarity_by_decade(by_season: DataFrame) -> DataFrame:
    """Per decade and scoreline seen by its end: games in it, and seasons since it was last seen.

    Works on the counts of ``scorelines_by_season``. Decades are broadcast: there
    are only as many as the calendar has.
    """
    decade = F.col("season_year") - F.pmod(F.col("season_year"), F.lit(10))
    counted = (by_season.groupBy(decade.alias("decade"), *SCORES)
               .agg(F.sum("games").alias("games"), F.max("season_year").alias("_seen")))
    decades = counted.groupBy("decade").agg(F.max("_seen").alias("_latest"))
    known = counted.groupBy(*SCORES).agg(F.min("decade").alias("_first"))
    rows = (known.join(F.broadcast(decades), F.col("decade") >= F.col("_first"))
            .join(counted, ["decade", *SCORES], "left"))
    last = F.max("_seen").over(Window.partitionBy(*SCORES).orderBy("decade"))
    return (rows.withColumn("last_season", last)
            .select("decade", *SCORES, F.coalesce("games", F.lit(0)).cast("long").alias("games"), "last_season",
                    (F.col("_latest") - F.col("last_season")).alias("seasons_since")))


def missing_scorelines(frequency: DataFrame) -> DataFrame:
    """Pairs of a home and an away score that have both occurred, but never in one game.

    Together with ``frequency`` the result holds every such pair once, so pairing
    the two lists of single scores makes no more rows than are asked for.
    ``expected_games`` is what independent scores would give.
    """
    home = frequency.groupBy("home_score").agg(F.sum("games").alias("home_games"))
    away = frequency.groupBy("away_score").agg(F.sum("games").alias("away_games"))
    total = frequency.agg(F.sum("games").alias("_all"))
    pairs = home.crossJoin(away).crossJoin(total)
    expected = F.col("home_games").cast("double") * F.col("away_games") / F.col("_all")
    return (pairs.join(frequency, SCORES, "left").filter(F.col("games").isNull())
            .select(*SCORES, "home_games", "away_games", expected.alias("expected_games")))


def unseen_scorelines(valid: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Scorelines of valid feed rows that no stored game has, with the first game in feed order.

    ``valid`` may be a stream: the stored scorelines are a fixed lookup, and the
    running state holds one row per unseen scoreline.
    """
    rows = valid.select(F.col("home_points").alias("home_score"), F.col("away_points").alias("away_score"),
                        F.struct(F.col("year").alias("season_year"), "page_year", "event_pos", "home_team",
                                 "away_team").alias("_game"))
    known = scored(stored_games).select(*SCORES).distinct()
    return (scored(rows).join(known, SCORES, "left_anti").groupBy(*SCORES)
            .agg(F.min("_game").alias("_first"), F.count(F.lit(1)).alias("games"))
            .select(*SCORES, "_first.season_year", "_first.home_team", "_first.away_team", "games"))


def approx_distinct_scorelines(games: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct scorelines."""
    return scored(games).agg(
        F.approx_count_distinct(F.struct(*SCORES), relative_error).cast("double").alias("estimate"))


def approx_top_scorelines(games: DataFrame, k: int = 5, tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most common scorelines from one pass, tracking at most ``tracked`` of them.

    The built-in frequent-items sketch takes one value, so both scores travel in
    one BIGINT. Counts are exact while no more than three quarters of ``tracked``
    scorelines occur, and else off by at most 3.5 / ``tracked`` of the games.
    """
    packed = F.shiftleft(F.col("home_score").cast("long"), 32).bitwiseOR(
        F.col("away_score").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    top = (scored(games).select(packed.alias("scoreline"))
           .agg(F.expr(f"approx_top_k(scoreline, {int(k)}, {int(tracked)})").alias("top")).select(F.inline("top")))
    scores = top.select(F.shiftright("item", 32).cast("int").alias("home_score"),
                        F.col("item").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("away_score"), "count")
    rank = F.row_number().over(Window.orderBy(F.desc("count"), *SCORES))
    return scores.select(rank.cast("int").alias("rank"), *SCORES, F.col("count").cast("double").alias("est_games"))

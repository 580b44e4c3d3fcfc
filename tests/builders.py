"""Small hand-built feed and warehouse rows for tests (all names are made up)."""

from __future__ import annotations

import datetime

from scorebook.schemas import GAMES, PAGE_STATUS, SCOREBOARD_EVENTS, SEASONS, TEAM_ALIASES, TEAMS

LANDED = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
ABSENT = object()


def event(page_year, pos, year="2008", slug="regular-season", week=1, home="Home Club", hs="20",
          hs_away="17", away="Away Club", notes=None, competitions=ABSENT, event_id=None):
    """One landed feed row. ``competitions`` overrides the usual one-competition layout."""
    if competitions is ABSENT:
        competitions = [([(hs, (home,)), (hs_away, (away,))], notes)]
    season = None if year is None and slug is None else (year, slug)
    return (event_id if event_id is not None else page_year * 1000 + pos, page_year, pos, LANDED,
            f"{away} at {home}", None, season, None if week is None else (week,), competitions)


def events_df(spark, rows):
    return spark.createDataFrame(rows, SCOREBOARD_EVENTS)


def page_status_df(spark, codes: dict[int, int]):
    return spark.createDataFrame([(y, c, LANDED) for y, c in codes.items()], PAGE_STATUS)


def teams_df(spark, rows):
    return spark.createDataFrame(rows, TEAMS)


def seasons_df(spark, rows):
    return spark.createDataFrame(rows, SEASONS)


def aliases_df(spark, rows):
    return spark.createDataFrame(rows, TEAM_ALIASES)


def game(game_id, season_id, home_id, away_id, hs, as_, round_="Regular Season", week=1):
    return (game_id, season_id, home_id, away_id, hs, as_, datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc),
            week, round_)


def games_df(spark, rows):
    return spark.createDataFrame(rows, GAMES)

"""Synchronising stored games with the feed (all rows are made up unless read from the test tables)."""

import datetime

from scorebook.operators import sync
from scorebook.plans import warehouse
from scorebook.sources.tables import read_table
from tests.builders import game, games_df, seasons_df, teams_df
from tests.helpers import assert_same, spark_rows

UTC = datetime.timezone.utc


def feed_row(pos, home, away, week, home_points, away_points, landed_day=1, date=None):
    return (2008, "regular-season", home, away, week, datetime.datetime(2009, 1, landed_day, tzinfo=UTC), 2008, pos,
            date, home_points, away_points, "Regular Season")


def test_games_are_corrected_or_added_once(spark):
    valid = spark.createDataFrame([
        feed_row(1, "A", "B", 1, 7, 0), feed_row(1, "A", "B", 1, 10, 0, landed_day=2),  # corrected later
        feed_row(2, "A", "B", None, 3, None),                                           # null week, one score
        feed_row(3, "B", "A", 2, 6, 6, date="2008-09-14T17:00Z"), feed_row(3, "B", "A", 2, 6, 6, date=None),
    ], "year int, season_type string, home_team string, away_team string, week int, landed_at timestamp, "
       "page_year int, event_pos long, landed_date string, home_points int, away_points int, round_type string")
    teams, seasons = teams_df(spark, [(1, "A"), (2, "B"), (3, "A")]), seasons_df(spark, [(5, 2008, "regular-season")])
    stored = games_df(spark, [game(1, 5, 1, 2, 7, 0), game(2, 5, 3, 2, 10, 0), game(3, 5, 1, 2, 0, 9, week=None),
                              game(4, 5, 1, 99, 1, 1)])
    named = sync.identified(stored, teams, seasons)
    newest = sync.newest_games(valid)
    kept = {r.game_id: (r.home_score, r.away_score, r.changed) for r in sync.corrected_games(named, newest).collect()}
    assert kept == {1: (10, 0, True), 2: (10, 0, False), 3: (3, 9, True), 4: (1, 1, False)}
    added = sync.missing_games(named, newest, teams, seasons, 5).collect()
    assert [(r.game_id, r.home_team_id, r.away_team_id, r.week, r.home_score) for r in added] == [(5, 2, 1, 2, 6)]


def test_a_second_run_changes_nothing(spark, data_dir, scratch_dir):
    root, once, twice = f"{data_dir}/sf0.01", f"{scratch_dir}/once", f"{scratch_dir}/twice"
    changes = warehouse.sync_warehouse(spark, root, out_dir=once)
    counts = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    assert counts["added"] and counts["updated"]
    games = read_table(spark, once, "games")
    assert games.count() == read_table(spark, root, "games").count() + counts["added"]
    assert warehouse.sync_warehouse(spark, root, stored=once, out_dir=twice).isEmpty()
    assert_same(spark_rows(games), spark_rows(read_table(spark, twice, "games")), games.columns)

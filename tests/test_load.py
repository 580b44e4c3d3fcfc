"""Load: quarantine, strict mode, key assignment, reruns and reloads."""

import pytest
from pyspark.sql import functions as F

from scorebook.operators import feed
from scorebook.plans.load import LoadRejected, load
from scorebook.sources.tables import table_path
from scorebook.sources.warehouse import Warehouse
from tests.builders import event, events_df, page_status_df, seasons_df, teams_df


def extracted(spark, rows):
    return feed.extract_games(events_df(spark, rows), page_status_df(spark, {}), [2008, 2009])


def base_warehouse(spark, folder):
    teams_df(spark, [(1, "Zeta Club"), (2, "Home Club"), (5, "Home Club")]).write.parquet(table_path(folder, "teams"))
    seasons_df(spark, [(4, 2008, "regular-season")]).write.parquet(table_path(folder, "seasons"))
    spark.createDataFrame([(40, 4, 1, 2, 3, 0, None, 1, "Regular Season")],
                          "game_id long, season_id long, home_team_id long, away_team_id long, home_score int, "
                          "away_score int, date timestamp, week int, round string").write.parquet(
        table_path(folder, "games"))


FEED = [
    event(2008, 1, home="Home Club", away="Away Club", hs=" 07", hs_away="10"),
    event(2008, 2, home="Beta Club", away="Home Club", hs="", hs_away="3"),              # bad home score
    event(2009, 1, year="2008", slug="post-season", week=3, away="Gamma Club",
          notes=[("event", "Conference Championship")]),                                # bad round
    event(2009, 2, year="2009", home="Beta Club", away=None),                           # missing away team
    event(2009, 3, year="2009", slug="post-season", week=1, hs=None, hs_away=None),
    event(2009, 3, year="2009", slug="post-season", week=1, hs=None, hs_away=None),     # identical repeat
]


def test_quarantine_load(spark, scratch_dir):
    base_warehouse(spark, scratch_dir + "/base")
    wh = Warehouse(root=scratch_dir + "/wh", base=scratch_dir + "/base")
    result = load(extracted(spark, FEED), wh, "first")
    rejects = sorted((r.page_year, r.event_pos, r.rule, r.value) for r in result.rejects.collect())
    assert rejects == [(2008, 2, "home_score", ""), (2009, 1, "round", "Conference Championship"),
                       (2009, 2, "away_team", None)]
    teams = {r.name: r.team_id for r in result.teams.filter(F.col("team_id") > 5).collect()}
    assert teams == {"Away Club": 6}
    seasons = sorted((r.season_id, r.year, r.type) for r in result.seasons.collect())
    assert seasons == [(4, 2008, "regular-season"), (5, 2009, "post-season")]
    games = sorted(tuple(r) for r in result.games.select(
        "game_id", "season_id", "home_team_id", "away_team_id", "home_score", "away_score", "round").collect())
    assert games == [(41, 4, 2, 6, 7, 10, "Regular Season"),
                     (42, 5, 2, 6, None, None, "Wild Card Round"), (43, 5, 2, 6, None, None, "Wild Card Round")]


def test_rerun_and_reload(spark, scratch_dir):
    base_warehouse(spark, scratch_dir + "/base")
    wh = Warehouse(root=scratch_dir + "/wh", base=scratch_dir + "/base")
    batch = extracted(spark, FEED)
    first = sorted(tuple(r) for r in load(batch, wh, "one").games.collect())
    again = sorted(tuple(r) for r in load(batch, wh, "one").games.collect())
    assert first == again
    assert wh.table(spark, "teams").count() == 4
    reloaded = load(batch, wh, "two")
    assert reloaded.teams.count() == 4 and reloaded.seasons.count() == 2
    assert sorted(r.game_id for r in reloaded.games.collect()) == [44, 45, 46]
    assert wh.table(spark, "games").count() == 7


def test_strict_load_writes_nothing(spark, scratch_dir):
    base_warehouse(spark, scratch_dir + "/base")
    wh = Warehouse(root=scratch_dir + "/wh", base=scratch_dir + "/base")
    with pytest.raises(LoadRejected) as err:
        load(extracted(spark, FEED), wh, "strict", on_violation="fail")
    assert err.value.violations.count() == 3
    assert wh.table(spark, "teams").count() == 3 and wh.table(spark, "games").count() == 1
    clean = load(extracted(spark, FEED[:1]), wh, "strict", on_violation="fail")
    assert clean.games.count() == 1

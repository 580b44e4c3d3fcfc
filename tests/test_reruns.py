"""Reruns replace what an earlier run left, streams leave other seasons alone, and text rules hold at line ends."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from scorebook.functions.scores import parse_kickoff, score_ok
from scorebook.functions.text import folded
from scorebook.operators import feed
from scorebook.operators.listing import season_listing
from scorebook.operators.quality import cascade_delete_teams
from scorebook.plans import load as load_plans
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming import jobs
from tests.builders import event, events_df, page_status_df


def test_rerun_without_new_rows_leaves_none_behind(spark, scratch_dir):
    warehouse = Warehouse(root=scratch_dir)
    status = page_status_df(spark, {})
    bad = event(2008, 1, year="2008", week=1, hs="7\n", home="Made-up Club")
    good = event(2008, 2, year="2008", week=1)
    first = feed.extract_games(events_df(spark, [bad, good]), status, [2008])
    assert load_plans.load(first, warehouse, "one").rejects.count() == 1
    nothing = feed.extract_games(events_df(spark, [good]), status, [2007])
    second = load_plans.load(nothing, warehouse, "one")
    assert [t.count() for t in (second.games, second.teams, second.seasons, second.rejects)] == [0, 0, 0, 0]


def test_reset_empties_the_warehouse(spark, scratch_dir):
    warehouse = Warehouse(root=scratch_dir)
    games = feed.extract_games(events_df(spark, [event(2008, 2, year="2008", week=1)]), page_status_df(spark, {}), [2008])
    load_plans.load(games, warehouse, "one")
    assert {r.table_name: r.rows for r in load_plans.reset_warehouse(spark, warehouse).collect()} == {
        "games": 0, "teams": 0, "seasons": 0}
    assert load_plans.load(games, warehouse, "two").games.first().game_id == 1


def test_rebuild_dates_games(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rebuilt = load_plans.rebuild_warehouse(spark, root)
    rows = rebuilt.agg(F.count(F.lit(1)), F.min("game_id"), F.max("game_id"), F.max(F.year("date"))).first()
    assert rows[0] == rows[2] and rows[1] == 1 and rows[3] > 2000
    first = sorted(map(str, rebuilt.collect()))
    assert sorted(map(str, load_plans.rebuild_warehouse(spark, root).collect())) == first


def test_streaming_listing_replaces_touched_seasons_only(spark, scratch_dir):
    landing, out, root = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/root"
    status = page_status_df(spark, {2021: 200, 2022: 200, 2023: 200, 2024: 200, 2025: 200})
    status.write.parquet(f"{root}/page_status.parquet")
    steps = [[event(1990, 1, year="1990", week=1)], [event(2022, 5, year="2022", week=1)],
             [event(2023, 1, year="2023", week=2)], [event(2022, 2, year="2022", week=1, home="Late Club")]]
    landed = []
    for rows in steps:
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        landed += rows
        streamed = jobs.streaming_season_results(spark, root, source=landing, out_dir=out)
        expected = season_listing(events_df(spark, landed), status).collect()
        assert sorted(map(str, streamed.select(*expected[0].__fields__).collect())) == sorted(map(str, expected))
        for year in (2022, 2023, 2024):
            parts = sorted(Path(f"{out}/documents/season_year={year}").glob("part-*"))
            document = json.loads("".join(p.read_text() for p in parts))
            lines = sum(map(len, document["Regular Season"].values()))
            assert lines == sum(r.season_year == year and r.section == "Regular Season" for r in expected)


def test_team_cascade_matches_names_exactly(spark):
    teams = spark.createDataFrame([(1, "Port"), (2, "port"), (3, "Port"), (4, "Bay")], "team_id long, name string")
    games = spark.createDataFrame([(1, 1, 3), (2, 2, 4), (3, 9, 4), (4, 9, 3), (4, 9, 3)],
                                  "game_id long, home_team_id long, away_team_id long")
    kept_teams, kept_games, removed = cascade_delete_teams(games, teams, ["Port", "Nobody"])
    assert sorted(r.team_id for r in kept_teams.collect()) == [2, 4]
    assert sorted(r.game_id for r in kept_games.collect()) == [2, 3]
    assert sorted(r.game_id for r in removed.collect()) == [1, 4, 4]
    assert cascade_delete_teams(games, teams, ["Nobody"])[2].count() == 0


def test_text_rules(spark):
    row = spark.range(1).select(score_ok(F.lit("7\n")).alias("line"), score_ok(F.lit(" 07")).alias("spaced"),
                                folded(F.lit("Bay ½ Club 4")).alias("name"),
                                parse_kickoff(F.lit("2008-02-30T10:00Z")).alias("no_day"),
                                parse_kickoff(F.lit("2008-02-03T10:05Z")).cast("string").alias("date")).first()
    assert tuple(row) == (False, True, "bayclub4", None, "2008-02-03 10:05:00")

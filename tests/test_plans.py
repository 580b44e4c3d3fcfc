"""Plan shape: filters reach the scan, no Python in relational jobs, no global windows on games."""

import contextlib
import io

import pytest

from scorebook.plans import feed, franchises, scorelines, warehouse
from scorebook.sources.warehouse import write_table
from tests.builders import aliases_df, game, games_df, seasons_df, teams_df


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


RELATIONAL = [
    feed.extract_drop_reasons, feed.event_round_labels, scorelines.top_scorelines, scorelines.scoreline_matches,
    scorelines.first_scorelines, franchises.franchise_game_log, franchises.team_profile, franchises.head_to_head,
    warehouse.check_unique_keys, warehouse.duplicate_games,
]


@pytest.mark.parametrize("job", RELATIONAL, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_page_filter_reaches_scan(spark, data_dir):
    games = feed.extracted(spark, f"{data_dir}/sf0.001", seasons=range(2000, 2010))
    text = plan_text(games)
    assert "GreaterThanOrEqual(page_year,2000)" in text and "LessThanOrEqual(page_year,2010)" in text


def test_no_unpartitioned_window_over_games(spark, data_dir):
    for job in (franchises.season_win_rate_per_game, franchises.best_season, scorelines.top_scorelines_by_season):
        text = plan_text(job(spark, f"{data_dir}/sf0.001"))
        assert "SinglePartition" not in text


def test_statistics_use_partial_aggregation(spark, data_dir):
    text = plan_text(franchises.franchise_totals(spark, f"{data_dir}/sf0.001"))
    assert text.count("HashAggregate") >= 2


def test_games_are_not_shuffled_to_look_up_clubs(spark, scratch_dir):
    # each table is far below this limit, though a join of two is taken to be above it (all rows are made up)
    write_table(games_df(spark, [game(1, 5, 1, 2, 7, 0)]), scratch_dir, "games")
    write_table(teams_df(spark, [(1, "A"), (2, "B")]), scratch_dir, "teams")
    write_table(seasons_df(spark, [(5, 2008, "regular-season")]), scratch_dir, "seasons")
    write_table(aliases_df(spark, [("B", "C")]), scratch_dir, "team_aliases")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "64k")
    try:
        text = plan_text(franchises.franchise_game_log(spark, scratch_dir))
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text and "SortMergeJoin" not in text

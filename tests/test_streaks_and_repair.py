"""Win streaks, warehouse repair, running profiles and scoreline alerts (all rows are made up)."""

import datetime

from pyspark.sql import functions as F

from scorebook.operators import franchises, quality
from scorebook.plans import franchises as franchise_jobs, warehouse
from scorebook.plans.feed import extracted
from scorebook.operators.load import valid_rows
from scorebook.operators.scorelines import unseen_scorelines
from scorebook.sources.tables import read_table
from scorebook.streaming import jobs as streaming
from tests.builders import aliases_df
from tests.helpers import assert_same, spark_rows


def played(day, home, away, home_score, away_score):
    return ("2008", "regular-season", home, away, f"2008-09-{day:02}T18:00Z", home_score, away_score)


def streaks(spark, rows):
    valid = spark.createDataFrame(rows, "season_year string, season_type string, home_team string, away_team string, "
                                        "landed_date string, home_points int, away_points int")
    aliases = aliases_df(spark, [("Old Owls", "Owls")])
    found = franchises.longest_win_streaks(franchises.dated_franchise_log(valid, aliases))
    day = F.date_format("first_win", "d").cast("int"), F.date_format("last_win", "d").cast("int")
    return {r[0]: tuple(r)[1:] for r in found.select("franchise", "wins", *day).collect()}


def test_streaks_cross_renames_and_end_with_a_tie_or_loss(spark):
    assert streaks(spark, [
        played(1, "Old Owls", "Bears", 7, 0), played(1, "Old Owls", "Bears", 7, 0),  # landed twice
        played(2, "Bears", "Owls", 0, 3),
        played(3, "Owls", "Bears", 3, 3),
        played(4, "Owls", "Bears", 9, 0), played(5, "Owls", "Bears", 9, 0),
        played(6, "Owls", "Bears", 0, 9),
        played(7, "Owls", "Old Owls", 1, 0),                                         # one franchise, both sides
        (*played(8, "Owls", "Bears", 1, 0)[:4], None, 1, 0),                         # no date
        played(9, "Owls", "Bears", None, 0),
    ]) == {"Owls": (2, 1, 2), "Bears": (1, 6, 6)}


def test_streaks_of_the_feed_match_a_plain_walk_through_the_games(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    games = franchise_jobs.extract_games(franchise_jobs.read_feed(spark, root),
                                         franchise_jobs.read_page_status(spark, root), None, with_date=True)
    log = franchises.dated_franchise_log(valid_rows(games), read_table(spark, root, "team_aliases"))
    order = ["franchise", "kickoff", "home_team", "away_team", "home_score", "away_score"]
    best, run, current = {}, [], None
    for row in sorted(log.select(*order, "win").collect()):
        if row.franchise != current or not row.win:
            run, current = [], row.franchise
        if row.win:
            run = [*run, row.kickoff]
            if len(run) > best.get(current, (0,))[0]:
                best[current] = (len(run), run[0], run[-1])
    assert best
    assert {r[0]: tuple(r)[1:] for r in franchise_jobs.longest_win_streaks(spark, root).collect()} == best


def test_repair_leaves_nothing_to_find_and_changes_nothing_twice(spark, data_dir, scratch_dir):
    once, twice = f"{scratch_dir}/once", f"{scratch_dir}/twice"
    root = f"{data_dir}/sf0.01"
    games = spark_rows(warehouse.repair_warehouse(spark, root, once))
    for check in (warehouse.check_row_rules, warehouse.check_unique_keys, warehouse.check_foreign_keys,
                  warehouse.duplicate_games):
        assert check(spark, once).isEmpty(), check.__name__
    assert_same(games, spark_rows(warehouse.repair_warehouse(spark, once, twice)), list(games[0]))
    assert read_table(spark, twice, "games").count() == len(games)
    assert spark.read.parquet(f"{twice}/quarantined_games.parquet").isEmpty()
    named = spark.read.parquet(f"{once}/quarantined_games.parquet").select(F.explode("broken_rules")).distinct()
    assert {r[0] for r in named.collect()} <= {"season_id", "home_team_id", "away_team_id", "round"}


def test_repair_merges_and_quarantines(spark):
    date = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    games = spark.createDataFrame(
        [(1, 10, 1, 2, 7, None, date, 1, "Regular Season"), (2, 11, 3, 2, 7, None, date, 1, "Regular Season"),
         (3, 12, 1, 2, 7, 0, date, 1, "Regular Season"), (4, 10, 1, 9, 7, 0, date, 1, "Final")],
        "game_id long, season_id long, home_team_id long, away_team_id long, home_score int, away_score int, "
        "date timestamp, week int, round string")
    teams = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, "a")], "team_id long, name string")
    seasons = spark.createDataFrame([(10, 2008, "regular-season"), (11, 2008, "regular-season"),
                                     (12, 2008, "preseason")], "season_id long, year int, type string")
    kept, kept_teams, kept_seasons, quarantined = quality.repaired(games, teams, seasons)
    assert [tuple(r)[:4] for r in kept.collect()] == [(1, 10, 1, 2)]
    assert sorted(r.team_id for r in kept_teams.collect()) == [1, 2, 4]
    assert [r.season_id for r in kept_seasons.collect()] == [10]
    assert {r.game_id: r.broken_rules for r in quarantined.collect()} == {
        3: ["season_id"], 4: ["away_team_id", "round"]}


def landed_in_parts(df, folder, parts):
    """Rows dealt over several files, as if they had landed one after the other."""
    df.repartition(parts).write.parquet(folder)
    return folder


def test_running_profile_equals_the_batch_profile(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    source = landed_in_parts(read_table(spark, root, "games"), f"{scratch_dir}/games", 3)
    current = streaming.streaming_team_profile(spark, root, source, f"{scratch_dir}/out", max_files=1)
    batch = franchise_jobs.team_profile_report(spark, root)
    assert_same(spark_rows(batch.profile), spark_rows(current), batch.profile.columns)
    for name in ("regular_season_wins", "win_rate_by_season"):
        expected = getattr(batch, name)
        stored = spark.read.parquet(f"{scratch_dir}/out/series/{name}.parquet")
        assert_same(spark_rows(expected), spark_rows(stored), expected.columns)


def test_each_unseen_scoreline_is_alerted_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    source = landed_in_parts(read_table(spark, root, "scoreboard_events"), f"{scratch_dir}/events", 3)
    out = f"{scratch_dir}/out"
    streaming.streaming_scoreline_alerts(spark, root, source=source, out_dir=out, max_files=1)
    current = streaming.streaming_scoreline_alerts(spark, root, source=source, out_dir=out)  # nothing new landed
    expected = unseen_scorelines(valid_rows(extracted(spark, root)), read_table(spark, root, "games"))
    rows = spark_rows(expected)
    assert rows
    assert_same(rows, spark_rows(current), expected.columns)
    alerts = spark_rows(spark.read.parquet(f"{out}/alerts").select("home_score", "away_score"))
    assert_same(rows, alerts, ["home_score", "away_score"])

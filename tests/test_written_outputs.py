"""Jobs leave on disk what their result says: snapshots, deletions, strict loads and reserved game ids."""

import pytest

from scorebook.operators.feed import extracted_seasons, extracted_teams
from scorebook.plans import feed, load, warehouse
from scorebook.sources.snapshot import read_snapshot_folder
from scorebook.sources.tables import read_table
from scorebook.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return sorted(map(str, df.collect()))


def test_snapshot_folder_holds_games_teams_and_seasons(spark, root, scratch_dir):
    returned = feed.extract_games(spark, root, snapshot_dir=scratch_dir)
    games, teams, seasons = read_snapshot_folder(spark, scratch_dir)
    assert rows(games.select(*returned.columns)) == rows(returned)
    assert rows(teams) == rows(extracted_teams(games))
    assert sorted(map(tuple, seasons.collect())) == sorted(map(tuple, extracted_seasons(games).collect()))


def test_season_deletion_writes_what_remains(spark, root, scratch_dir):
    removed = warehouse.cascade_delete(spark, root, years=[2001, 2002], out_dir=scratch_dir)
    games, seasons = read_table(spark, root, "games"), read_table(spark, root, "seasons")
    gone = {s.season_id for s in seasons.collect() if s.year in (2001, 2002)}
    stored = games.collect()
    assert gone and rows(removed) == sorted(str(r) for r in games.select("game_id", "season_id").collect() if r.season_id in gone)
    assert rows(read_table(spark, scratch_dir, "games")) == sorted(str(g) for g in stored if g.season_id not in gone)
    assert rows(read_table(spark, scratch_dir, "seasons")) == sorted(str(s) for s in seasons.collect() if s.season_id not in gone)


def test_strict_load_returns_the_rejects_and_writes_nothing(spark, root):
    violations = load.load_warehouse_strict(spark, root)
    assert rows(violations) == rows(load.load_rejects(spark, root)) != []
    written = load.warehouse_for(spark, root, "load_warehouse_strict")
    assert all(written.appended(spark, name).count() == 0 for name in ("games", "teams", "seasons"))


def test_game_ids_follow_reservations(spark, root, scratch_dir):
    stored = read_table(spark, root, "games").agg({"game_id": "max"}).first()[0]
    store = Warehouse(root=scratch_dir, base=root)
    assert store.reserve_game_ids(spark, "one", 10) == stored + 1
    assert store.reserve_game_ids(spark, "one", 7) == stored + 1  # the same load again
    assert store.reserve_game_ids(spark, "two", 0) == stored + 8
    assert store.reserve_game_ids(spark, "three", 5) == stored + 8
    store.reset(spark)
    assert Warehouse(root=scratch_dir).reserve_game_ids(spark, "four", 5) == 1

"""Strength ratings, club lineages and published reports (all rows are made up)."""

import random

import numpy as np
import pytest

from scorebook.operators import franchises
from scorebook.operators.lineages import club_lineages, linked_groups
from scorebook.operators.ratings import season_ratings
from scorebook.plans import franchises as franchise_jobs, reports, warehouse
from scorebook.sources.tables import read_table
from tests.builders import aliases_df, game, games_df, seasons_df, teams_df
from tests.helpers import assert_same, spark_rows


def equations(games):
    """The rating equations of one season as a dense system: games are (home, away, home score, away score)."""
    names = sorted({n for g in games for n in g[:2]})
    left, right = np.eye(len(names)) * 2, np.ones(len(names))
    for home, away, hs, as_ in games:
        h, a = names.index(home), names.index(away)
        left[[h, a], [h, a]] += 1
        left[[h, a], [a, h]] -= 1
        right[[h, a]] += np.array([1, -1]) * np.sign(hs - as_) / 2
    return dict(zip(names, np.linalg.solve(left, right)))


def test_ratings_solve_the_equations(spark):
    rng = random.Random(9)
    clubs = "ABCDEFGHIJ"
    # A is in most games, as one club can be; J plays K alone, apart from all others
    played = [(*rng.choice([("A", c) for c in clubs[1:9]] + [(clubs[i], clubs[i + 1]) for i in range(8)]),
               rng.randint(0, 9), rng.randint(0, 9)) for _ in range(600)] + [("J", "K", 3, 3)]
    ids = {c: i for i, c in enumerate("ABCDEFGHIJK", 1)}
    rows = [game(i, 1, ids[h], ids[a], hs, as_) for i, (h, a, hs, as_) in enumerate(played)]
    rows += [game(900, 1, 1, 12, 3, 0), game(901, 1, 1, 2, None, 0), game(902, 9, 1, 2, 3, 0), game(903, 1, 1, 99, 3, 0)]
    sided = franchises.sided_games(
        games_df(spark, rows), teams_df(spark, [(i, c) for c, i in ids.items()] + [(12, "Old A")]),
        seasons_df(spark, [(1, 2000, "regular-season")]), aliases_df(spark, [("Old A", "A")]))
    found = season_ratings(sided).collect()
    expected = equations(played)
    assert {r.franchise: pytest.approx(r.rating, rel=1e-6) for r in found} == expected
    assert np.mean([r.rating for r in found]) == pytest.approx(0.5)
    assert {r.franchise: (r.games, r.wins, r.losses) for r in found}["A"] == (
        sum("A" in g[:2] for g in played), sum("A" in g[:2] and (g[2] - g[3]) * (1 if g[0] == "A" else -1) > 0 for g in played),
        sum("A" in g[:2] and (g[2] - g[3]) * (1 if g[0] == "A" else -1) < 0 for g in played))


def test_ratings_of_stored_games(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    sided = franchise_jobs._sided(spark, root).filter(
        "season_year is not null and home_franchise <> away_franchise and home_score is not null and away_score is not null")
    seasons = {}
    for r in sided.collect():
        seasons.setdefault(r.season_year, []).append((r.home_franchise, r.away_franchise, r.home_score, r.away_score))
    expected = {(year, name): rating for year, games in seasons.items() for name, rating in equations(games).items()}
    found = {(r.season_year, r.franchise): r.rating for r in franchise_jobs.season_strength_ratings(spark, root).collect()}
    assert found == pytest.approx(expected, rel=1e-6)


def test_long_chains_share_a_label(spark):
    chain = list(range(300))
    random.Random(1).shuffle(chain)
    rows = [(n, f"{i}") for i, pair in enumerate(zip(chain, chain[1:])) for n in pair] + [(1000, "x"), (1001, "x"), (1002, "y")]
    found = {r.node: r.label for r in linked_groups(spark.createDataFrame(rows, "node long, link string")).collect()}
    assert found == {**dict.fromkeys(chain, 0), 1000: 1000, 1001: 1000, 1002: 1002}


def test_lineages_follow_renames_to_their_end(spark):
    teams = teams_df(spark, [(1, "St. Owls"), (2, "Bears"), (3, "Bears"), (4, "..."), (5, "!"), (6, "bears ")])
    aliases = aliases_df(spark, [("St Owls", "Mid Owls"), ("Mid Owls", "New Owls"), ("Ring", "Rang"), ("Rang", "Ring")])
    found = {r["name"]: (r.club, r.names) for r in club_lineages(teams, aliases).collect()}
    owls, ring, bears = ("New Owls", 4), ("Rang", 2), ("Bears", 2)
    assert found == {"St. Owls": owls, "St Owls": owls, "Mid Owls": owls, "New Owls": owls, "Ring": ring, "Rang": ring,
                     "Bears": bears, "bears ": bears, "...": ("...", 1), "!": ("!", 1)}


def test_reports_are_published_together(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    assert reports.latest_reports(spark, scratch_dir) is None
    page = reports.refresh_reports(spark, root, out_dir=scratch_dir)
    first = reports.latest_reports(spark, scratch_dir)
    games, teams, seasons = (read_table(spark, first, name) for name in ("games", "teams", "seasons"))
    aliases = read_table(spark, root, "team_aliases")
    stats = franchises.franchise_season_stats(franchises.franchise_game_log(games, teams, seasons, aliases))
    rows = spark_rows(page)
    assert_same(spark_rows(franchises.team_profile(stats, teams, aliases)), rows, page.columns)
    for name in ("scoreline_report", "top_scorelines", "regular_season_wins", "win_rate_by_season", "load_rejects"):
        assert not spark.read.parquet(f"{first}/{name}.parquet").isEmpty()

    def stopped(*_, **__):
        raise RuntimeError("stopped")

    original, reports.write_table = reports.write_table, stopped
    try:
        with pytest.raises(RuntimeError):
            reports.refresh_reports(spark, root, out_dir=scratch_dir)
    finally:
        reports.write_table = original
    assert reports.latest_reports(spark, scratch_dir) == first
    assert_same(rows, spark_rows(reports.refresh_reports(spark, root, out_dir=scratch_dir)), page.columns)
    assert reports.latest_reports(spark, scratch_dir) != first
    # the updated tables hold what the feed says, so another update finds nothing to change
    again = warehouse.sync_warehouse(spark, root, stored=first, out_dir=f"{scratch_dir}/again")
    assert again.isEmpty()

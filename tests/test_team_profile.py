"""The team profile agrees with the single-statistic jobs it summarises."""

from scorebook.plans import franchises


def by_franchise(df, *cols):
    return {r.franchise: tuple(r[c] for c in cols) for r in df.collect()}


def test_profile_consistent(spark, data_dir):
    root = f"{data_dir}/odd"
    report = franchises.team_profile_report(spark, root)
    profile = {r.franchise: r for r in report.profile.collect()}
    assert set(profile) == {r.franchise for r in franchises.franchise_display_name(spark, root).collect()}
    totals = by_franchise(franchises.franchise_totals(spark, root), "games", "wins")
    best = by_franchise(franchises.best_season(spark, root), "best_season", "best_season_wins")
    apps = by_franchise(franchises.super_bowl_appearances(spark, root), "appearances", "years")
    wins = by_franchise(franchises.super_bowl_wins(spark, root), "wins", "years")
    playoff = by_franchise(franchises.playoff_record(spark, root), "playoff_games", "playoff_wins")
    for name, row in profile.items():
        assert (row.games, row.wins) == totals.get(name, (0, 0))
        assert row.wins <= row.games
        assert (row.best_season, row.best_season_wins) == best.get(name, (None, None))
        assert (row.super_bowl_appearances, row.super_bowl_years) == apps.get(name, (0, ""))
        assert (row.super_bowl_wins, row.super_bowl_win_years) == wins.get(name, (0, ""))
        assert (row.playoff_games, row.playoff_wins) == playoff.get(name, (0, 0))
    series = {(r.franchise, r.season_year) for r in report.win_rate_by_season.collect()}
    assert {(r.franchise, r.season_year) for r in report.regular_season_wins.collect()} <= series

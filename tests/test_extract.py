"""Extract: page window, exact season text, failed pages, repeats, all-star drop, accounting."""

from collections import Counter

from scorebook.operators import feed
from tests.builders import event, events_df, page_status_df


def rows_fixture():
    return [
        event(2008, 1, year="2008", slug="preseason"),                 # other season type
        event(2008, 2, year="2007", slug="post-season", week=1),       # previous season, not requested
        event(2008, 3, year="2008", week=1),
        event(2008, 3, year="2008", week=1),                           # identical repeat
        event(2008, 4, year="2008", week=None),
        event(2009, 1, year="2008", slug="post-season", week=4, home="AFC", away="NFC"),
        event(2009, 2, year="2008", slug="post-season", week=5, home="AFC", away="NFC"),  # all-star, dropped
        event(2009, 3, year="2009", week=1, hs=None, hs_away=""),
        event(2010, 1, year="2009", slug="post-season", week=4),      # all-star from 2009 on, dropped
        event(2010, 2, year="2009", slug="post-season", week=5),
        event(2011, 1, year="2009", week=5),                           # page Y+2 is outside the window
        event(2009, 4, year=" 2009", week=2),                          # season text not exact
        event(2009, 5, year="2009.0", week=2),
        event(2009, 6, year="2009", week=3, competitions=[]),          # no sides
    ]


def test_extract_games(spark):
    games = feed.extract_games(events_df(spark, rows_fixture()), page_status_df(spark, {2008: 200, 2009: 200}),
                               [2008, 2009])
    got = Counter((r.page_year, r.event_pos, r.round_type, r.season_year) for r in games.collect())
    assert got == Counter({
        (2008, 3, "Regular Season", "2008"): 2, (2008, 4, "Regular Season", "2008"): 1,
        (2009, 1, "Super Bowl", "2008"): 1, (2009, 3, "Regular Season", "2009"): 1,
        (2010, 2, "Super Bowl", "2009"): 1, (2009, 6, "Regular Season", "2009"): 1,
    })
    sides = {(r.page_year, r.event_pos): (r.home_team, r.home_score, r.away_score) for r in games.collect()}
    assert sides[(2009, 3)] == ("Home Club", None, "")
    assert sides[(2009, 6)] == (None, None, None)


def test_failed_pages(spark):
    events = events_df(spark, rows_fixture())
    first_failed = feed.extract_games(events, page_status_df(spark, {2008: 500}), [2008, 2009])
    assert {r.season_year for r in first_failed.collect()} == {"2009"}
    second_failed = feed.extract_games(events, page_status_df(spark, {2010: 503}), [2008, 2009])
    assert {(r.page_year, r.event_pos) for r in second_failed.collect() if r.season_year == "2009"} == \
        {(2009, 3), (2009, 6)}


def test_drop_reasons_account_for_every_row(spark):
    events = events_df(spark, rows_fixture())
    status = page_status_df(spark, {2011: 404})
    reasons = {r.reason: r.rows for r in feed.drop_reasons(events, status, [2008, 2009]).collect()}
    assert sum(reasons.values()) == len(rows_fixture())
    assert reasons["kept"] == feed.extract_games(events, status, [2008, 2009]).count()
    assert reasons == {"kept": 7, "page_failed": 1, "season_window": 3, "season_type": 1, "all_star": 2}


def test_flatten_odd_shapes(spark):
    rows = [event(2008, 0, competitions=None), event(2008, 1, competitions=[([("7", ("Solo",))], None)]),
            event(2008, 2, competitions=[([], None)]), event(2008, 3, year=None, slug=None, week=None)]
    flat = {r.event_pos: r for r in feed.flatten_events(events_df(spark, rows)).collect()}
    assert flat[0].home_team is None and flat[1].home_team == "Solo" and flat[1].away_team is None
    assert flat[2].home_score is None and flat[3].season_year is None and flat[3].week is None


def test_repeated_events(spark):
    rows = [event(2008, 1, event_id=7), event(2008, 1, event_id=7), event(2009, 9, event_id=8),
            event(2010, 2, event_id=8), event(2010, 3, event_id=9)]
    got = {r.event_id: (r.landed_rows, r.pages, r.identical) for r in feed.repeated_events(events_df(spark, rows)).collect()}
    assert got == {7: (2, 1, True), 8: (2, 2, False)}


def test_season_page_status(spark):
    got = {r.season_year: r.status for r in
           feed.season_page_status(page_status_df(spark, {2008: 500, 2010: 404}), [2007, 2008, 2009, 2010]).collect()}
    assert got == {2007: "partial", 2008: "missing", 2009: "partial", 2010: "missing"}

"""The snapshot document reads back exactly, in feed order."""

from scorebook.operators import feed
from scorebook.sources.snapshot import read_snapshot_document, write_snapshot_document
from tests.builders import event, events_df, page_status_df


def test_roundtrip(spark, scratch_dir):
    rows = [event(2009, 2, year="2008", slug="post-season", week=2, home='Quote "Club"', hs=None),
            event(2008, 5, year="2008", week=None, away="Ünïcode Club"),
            event(2008, 1, year="2008", week=3), event(2008, 1, year="2008", week=3)]
    games = feed.extract_games(events_df(spark, rows), page_status_df(spark, {}), [2008])
    write_snapshot_document(games, feed.extracted_teams(games), feed.extracted_seasons(games), scratch_dir + "/s")
    back = read_snapshot_document(spark, scratch_dir + "/s").orderBy("pos").collect()
    expected = sorted(games.collect(), key=lambda r: (r.season_year, r.page_year, r.event_pos))
    assert [r.pos for r in back] == [0, 1, 2, 3]
    fields = ["season_year", "season_type", "home_team", "away_team", "home_score", "away_score", "week", "round_type"]
    assert [tuple(r[f] for f in fields) for r in back] == [tuple(r[f] for f in fields) for r in expected]

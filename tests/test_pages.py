"""Raw JSON pages read into the landed-feed layout and extract like the landed table."""

import json
import os

from scorebook.operators import feed
from scorebook.sources.pages import page_status_from_pages, read_pages


def write_page(folder, year, events):
    os.makedirs(f"{folder}/page_year={year}", exist_ok=True)
    with open(f"{folder}/page_year={year}/page.json", "w") as out:
        json.dump({"events": events}, out, indent=2)


def game(event_id, year, slug, week, home, hs, away, as_, notes=None):
    competition = {"competitors": [{"score": hs, "team": {"displayName": home}},
                                   {"score": as_, "team": {"displayName": away}}]}
    if notes is not None:
        competition["notes"] = notes
    event = {"id": str(event_id), "season": {"year": year, "slug": slug}, "competitions": [competition]}
    if week is not None:
        event["week"] = {"number": week}
    return event


def test_pages_extract(spark, scratch_dir):
    # Invented clubs and scores, shaped like a scoreboard page.
    write_page(scratch_dir, 2008, [game(1, "2008", "regular-season", 1, "North Club", "20", "South Club", "17"),
                                   game(2, 2008, "preseason", 1, "North Club", "3", "South Club", "0")])
    write_page(scratch_dir, 2009, [game(3, "2008", "post-season", 4, "South Club", "24", "North Club", "21",
                                        notes=[{"type": "event", "headline": "Super Bowl"}]),
                                   game(4, "2009", "regular-season", None, "East Club", None, "West Club", "7")])
    events = read_pages(spark, scratch_dir)
    rows = sorted((r.page_year, r.event_pos, r.event_id) for r in events.collect())
    assert rows == [(2008, 0, 1), (2008, 1, 2), (2009, 0, 3), (2009, 1, 4)]
    status = page_status_from_pages(spark, scratch_dir)
    games = sorted((r.season_year, r.round_type, r.home_team, r.home_score, r.week)
                   for r in feed.extract_games(events, status, [2008, 2009]).collect())
    assert games == [("2008", "Regular Season", "North Club", "20", 1), ("2008", "Super Bowl", "South Club", "24", 4),
                     ("2009", "Regular Season", "East Club", None, None)]

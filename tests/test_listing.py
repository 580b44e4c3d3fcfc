"""Season listings and their JSON documents."""

import json
import os

from scorebook.operators.listing import season_listing
from scorebook.plans.listing import write_season_documents
from tests.builders import event, events_df, page_status_df

FEED = [
    event(2022, 1, year="2022", week=10, home="A", away="B", hs="1", hs_away="2"),
    event(2022, 2, year="2022", week=2, home="C", away="D", hs=None, hs_away="0"),
    event(2022, 3, year="2022", week=None, home="E", away="F"),
    event(2023, 1, year="2022", slug="post-season", week=4, home="G", away="H"),
    event(2022, 5, year="2022", week=2, home="I", away="J"),
    event(2023, 2, year="2022", slug="post-season", week=6, home="X", away="Y"),
    event(2024, 1, year="2023", week=1),
]


def test_listing_rows(spark):
    rows = season_listing(events_df(spark, FEED), page_status_df(spark, {2024: 500}), [2022, 2023, 2024]).collect()
    got = sorted((r.season_year, r.section, r.bucket, r.bucket_order, r.pos or 0, r.line or "") for r in rows)
    assert (2022, "Regular Season", "2", 1, 1, "C None - 0 D") in got
    assert (2022, "Regular Season", "2", 1, 2, "I 20 - 17 J") in got
    assert (2022, "Regular Season", "10", 2, 1, "A 1 - 2 B") in got
    assert (2022, "Regular Season", "Unknown Week", 3, 1, "E 20 - 17 F") in got
    assert (2022, "Playoffs", "Super Bowl", 4, 1, "G 20 - 17 H") in got
    assert (2022, "Playoffs", "Wild Card Round", 1, 0, "") in got
    assert {r[0] for r in got} == {2022, 2023}
    assert sum(1 for r in got if r[0] == 2023 and r[1] == "Playoffs") == 5
    assert not any("X" in r[5] for r in got)


def test_documents(spark, scratch_dir):
    listing = season_listing(events_df(spark, FEED), page_status_df(spark, {}), [2022, 2023])
    write_season_documents(listing, scratch_dir + "/docs")
    folder = scratch_dir + "/docs/season_year=2022"
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".txt"))
    doc = json.loads(text)
    assert list(doc["Regular Season"]) == ["2", "10", "Unknown Week"]
    assert doc["Regular Season"]["2"] == ["C None - 0 D", "I 20 - 17 J"]
    assert list(doc["Playoffs"]) == ["Wild Card Round", "Divisional Round", "Championship Round", "Super Bowl",
                                     "Pro Bowl"]
    assert doc["Playoffs"]["Super Bowl"] == ["G 20 - 17 H"] and doc["Playoffs"]["Pro Bowl"] == []

"""Round rules against a plain-Python statement of them, over every combination."""

import itertools

from scorebook.operators.feed import event_round_labels
from tests.builders import event, events_df

LABEL_NOTES = {
    None: None,
    "Super Bowl": [("event", "Super Bowl Preview")],
    "Conference Championship": [("event", "AFC CONFERENCE championship")],
}


def expected_round(slug, week, year, label):
    if slug == "regular-season":
        return label or "Regular Season", False
    if week in (1, 2, 3):
        return label or ["Wild Card Round", "Divisional Round", "Championship Round"][week - 1], False
    if (week == 4 and year >= 2009) or (week == 5 and year <= 2008):
        return None, True
    if week in (4, 5):
        return "Super Bowl", False
    return label or "Regular Season", False


def test_decision_table(spark):
    combos = list(itertools.product(["regular-season", "post-season"], [None, 1, 2, 3, 4, 5, 6],
                                    [2008, 2009], list(LABEL_NOTES)))
    rows = [event(year, i, year=str(year), slug=slug, week=week, notes=LABEL_NOTES[label])
            for i, (slug, week, year, label) in enumerate(combos)]
    got = {r.event_pos: r for r in event_round_labels(events_df(spark, rows)).collect()}
    assert len(got) == len(combos)
    for i, (slug, week, year, label) in enumerate(combos):
        want_round, want_dropped = expected_round(slug, week, year, label)
        row = got[i]
        assert (row.headline_label, row.round_type, row.dropped) == (label, want_round, want_dropped), combos[i]


def test_headline_details(spark):
    cases = [
        ([("event", "SUPER BOWL"), ("event", "Conference Championship")], "Conference Championship"),
        ([("event", "Conference Championship then Super Bowl")], "Super Bowl"),
        ([("other", "Super Bowl")], None),
        ([("event", None)], None),
        ([], None),
        ([("event", "super bowlx"), ("event", "Wild card")], "Super Bowl"),
    ]
    rows = [event(2008, i, notes=notes) for i, (notes, _) in enumerate(cases)]
    got = {r.event_pos: r.headline_label for r in event_round_labels(events_df(spark, rows)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_only_digit_years_and_exact_slugs(spark):
    rows = [event(2008, 0, year="2008.0"), event(2008, 1, year=" 2008"), event(2008, 2, slug="Regular-Season"),
            event(2008, 3, slug="preseason"), event(2008, 4, year="02008"), event(2008, 5, year=None, slug=None)]
    got = event_round_labels(events_df(spark, rows)).collect()
    assert [(r.event_pos, r.season_year) for r in got] == [(4, 2008)]

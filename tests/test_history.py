"""Answers as of a moment, form, conflicts, greatest seasons and margins on small made-up rows."""

import datetime
import random

import numpy as np
import pytest

from scorebook.operators import franchises, margins, scorelines
from scorebook.operators.feed import repeated_events
from scorebook.operators.load import load_rejects, valid_rows
from scorebook.operators.skyline import skyline, unbeaten
from scorebook.plans import scorelines as scoreline_jobs
from tests.builders import aliases_df, event, events_df, game, games_df, seasons_df

VALID = ("season_year string, season_type string, home_team string, away_team string, landed_date string, "
         "home_points int, away_points int, event_id long, landed_at timestamp")


def at(day, hour=0):
    return datetime.datetime(2024, 1, day, hour, tzinfo=datetime.timezone.utc)


def landed(event_id, day, kickoff, home="Owls", away="Bears", hs=7, as_=0):
    return ("2023", "regular-season", home, away, kickoff, hs, as_, event_id, at(day))


def test_requests_see_only_what_had_landed(spark):
    valid = spark.createDataFrame([
        landed(1, 2, "2024-01-01T18:00Z"), landed(1, 2, "2024-01-01T18:00Z"),          # landed twice
        landed(2, 3, None, "Zebras"),                                                 # no date: never the latest of dated ones
        landed(3, 5, "2023-12-01T18:00Z"), landed(1, 6, "2024-01-05T18:00Z"),          # an old game late; a new date for event 1
        landed(4, 5, None, hs=1, as_=1), landed(5, 5, "2024-01-01T18:00Z", hs=None),
    ], VALID)
    asked = [(1, 7, 0, at(1)), (2, 7, 0, at(2)), (3, 7, 0, at(4)), (4, 7, 0, at(5)), (5, 7, 0, at(9)),
             (6, 0, 7, at(9)), (7, 1, 1, at(9)), (8, 7, 0, at(9))]
    requests = spark.createDataFrame(asked, "request_id long, home_score int, away_score int, asked_at timestamp")
    rows = {r.request_id: r for r in scorelines.requests_as_of(requests, valid).collect()}
    kickoff = {k: r.last_kickoff and (r.last_kickoff.month, r.last_kickoff.day) for k, r in rows.items()}
    assert {k: r.games for k, r in rows.items()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 3, 6: 0, 7: 1, 8: 3}
    assert kickoff == {1: None, 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (1, 5), 6: None, 7: None, 8: (1, 5)}
    assert all(r.happened == (r.games > 0) for r in rows.values()) and rows[7].home_team == "Owls"


def test_form_counts_the_last_games_across_renames(spark):
    valid = spark.createDataFrame([landed(i, 1, f"2023-0{1 + i // 28}-{1 + i % 28:02}T18:00Z", "Old Owls" if i < 6 else "Owls",
                                          hs=7 if i % 3 else 0) for i in range(15)], VALID)
    log = franchises.dated_franchise_log(valid, aliases_df(spark, [("Old Owls", "Owls")]))
    owls = sorted((r.game_no, r.win, r.last_games, r.last_wins) for r in franchises.franchise_form(log).collect() if r.franchise == "Owls")
    wins = [int(i % 3 > 0) for i in range(15)]
    assert owls == [(i + 1, wins[i], min(i + 1, 10), sum(wins[max(0, i - 9):i + 1])) for i in range(15)]


def test_conflicts_are_under_three_days(spark):
    valid = spark.createDataFrame([
        landed(1, 1, "2024-01-01T00:00Z"), landed(2, 1, "2024-01-04T00:00Z", away="Cats"),   # exactly 72 hours
        landed(3, 1, "2024-01-06T23:59Z", away="Dogs"), landed(3, 2, "2024-01-06T23:59Z", away="Dogs", hs=3),
        landed(4, 1, "2024-01-09T12:00Z", "Foxes", "Bears"), landed(5, 1, "2024-01-09T12:00Z", "Foxes", "Cats"),
        landed(6, 1, None, "Foxes", "Dogs"), landed(7, 1, "2024-01-10T12:00Z", "Foxes", "Old Foxes"),
    ], VALID)
    found = franchises.schedule_conflicts(valid, aliases_df(spark, [("Old Foxes", "Foxes")]))
    assert sorted((r.franchise, r.kickoff.day, r.away_team, r.conflicts, r.nearest_kickoff.day) for r in found.collect()) == [
        ("Foxes", 9, "Bears", 2, 9), ("Foxes", 9, "Cats", 2, 9), ("Foxes", 10, "Old Foxes", 2, 9),
        ("Owls", 4, "Cats", 1, 6), ("Owls", 6, "Dogs", 1, 4)]


def beats(a, b):
    return all(x >= y for x, y in zip(a, b)) and a != b


def test_skyline_equals_comparing_all_pairs(spark):
    rng = random.Random(6)
    points = [(rng.randint(0, 30), rng.randint(0, 30), rng.random()) for _ in range(500)]
    points += [(a, 30 - a, 0.5) for a in range(31)] + points[:20]
    best = [p for p in points if not any(beats(q, p) for q in points)]
    found = skyline(spark.createDataFrame(points, "a int, b long, c double").repartition(5), ["a", "b", "c"])
    assert sorted(map(tuple, found.collect())) == sorted(best)
    assert sorted(map(tuple, unbeaten(np.array(points)))) == sorted({tuple(map(float, p)) for p in best})
    assert skyline(spark.createDataFrame([], "a int, b int"), ["a", "b"]).isEmpty()


@pytest.fixture()
def many_games(spark, scratch_dir):
    """Games of six seasons with far more different margins than a sketch holds."""
    rng = random.Random(7)
    rows = [game(i, 1 + i % 6, 1, 2, int(rng.paretovariate(1.2) * 1000) % 1_000_000, rng.choice([0, 0, None, 3])) for i in range(60_000)]
    games_df(spark, rows).write.parquet(f"{scratch_dir}/games.parquet")
    years = {1: 1998, 2: 1999, 3: 2000, 4: 2001, 5: 2001, 6: None}
    seasons_df(spark, [(k, y, "regular-season") for k, y in years.items() if y]).write.parquet(f"{scratch_dir}/seasons.parquet")
    return scratch_dir, [(years[r[1]], abs(r[4] - r[5])) for r in rows if years[r[1]] and r[5] is not None and r[4] != r[5]]


def test_margin_ranks_are_within_one_percent(spark, many_games):
    root, won = many_games
    found = scoreline_jobs.margin_quantiles(spark, root).collect()
    assert {(r.level, r.period) for r in found} == {("season", y) for y in (1998, 1999, 2000, 2001)} | {
        ("decade", 1990), ("decade", 2000), ("all", None)}
    for r in found:
        own = [m for y, m in won if r.level == "all" or (y if r.level == "season" else y // 10 * 10) == r.period]
        assert r.games == len(own)
        for name, q in margins.QUANTILES.items():
            assert r[name] in own
            assert sum(m < r[name] for m in own) <= (q + 0.01) * len(own)
            assert sum(m <= r[name] for m in own) >= (q - 0.01) * len(own)


def test_a_season_is_summarised_without_the_others(spark, many_games):
    root, won = many_games
    path = f"{root}/summaries"
    first = scoreline_jobs.summarise_margins(spark, root, path, years=[1998]).collect()
    assert [r.season_year for r in first] == [1998]
    both = {r.season_year: r for r in scoreline_jobs.summarise_margins(spark, root, path, years=[2001]).collect()}
    assert set(both) == {1998, 2001} and both[1998].sketch == first[0].sketch
    assert both[2001].games == sum(y == 2001 for y, _ in won)


def test_repeats_a_microsecond_apart_are_not_identical(spark):
    rows = [event(2008, i, event_id=k) for k in (1, 2, 3) for i in (1, 1)]
    later = datetime.datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=datetime.timezone.utc)
    rows[1] = (*rows[1][:3], later, *rows[1][4:])
    found = {r.event_id: r.identical for r in repeated_events(events_df(spark, rows + [event(2008, 9)])).collect()}
    assert found == {1: False, 2: True, 3: True}


def test_scores_beyond_an_integer_are_rejected(spark):
    rows = [("2008", "regular-season", "A", "B", score, "0", 1, "Regular Season", 2008, i)
            for i, score in enumerate(["2147483647", "2147483648", "0000000000007", " 3 ", None, "9" * 30])]
    extracted = spark.createDataFrame(rows, "season_year string, season_type string, home_team string, away_team string, "
                                            "home_score string, away_score string, week int, round_type string, page_year int, event_pos long")
    assert sorted((r.event_pos, r.rule, r.value) for r in load_rejects(extracted).collect()) == [
        (1, "home_score", "2147483648"), (5, "home_score", "9" * 30)]
    assert [r.home_points for r in valid_rows(extracted).orderBy("event_pos").collect()] == [2147483647, 7, 3, None]

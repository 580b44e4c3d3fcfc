"""Feed rows landing in any order: bursts, news and fetch delays against plain walks through the sorted rows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from scorebook.sources.tables import read_table
from scorebook.streaming import arrivals
from tests.builders import event, events_df

MICRO = datetime.timedelta(microseconds=1)
HALF_HOUR, WEEK, HOUR = datetime.timedelta(minutes=30), datetime.timedelta(days=7), datetime.timedelta(hours=1)


def plain_bursts(rows):
    found = []
    for page, at in sorted((r.page_year, r.landed_at) for r in rows):
        if found and found[-1][0] == page and at - found[-1][2] <= HALF_HOUR:
            found[-1][2:] = at, found[-1][3] + 1
        else:
            found.append([page, at, at, 1])
    return sorted(map(tuple, found))


def plain_news(rows):
    found, before = [], None
    for key in sorted((r.event_id, r.landed_at, r.page_year, r.event_pos) for r in rows):
        if before is None or before[0] != key[0] or key[1] - before[1] > WEEK:
            found.append(key)
        before = key
    return found


def plain_delays(rows, fetches):
    at = {f.page_year: f for f in fetches}
    found = []
    for r in rows:
        f = at.get(r.page_year)
        near = f is not None and abs(r.landed_at - f.fetched_at) <= HOUR
        found.append((r.event_id, r.page_year, r.event_pos, r.landed_at, *(
            (f.fetched_at, f.status_code, (r.landed_at - f.fetched_at) // MICRO) if near else (None, None, None))))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def edge_rows(spark):
    """Rows exactly at, just under and just over every limit, some landed twice, dealt over five files in random order."""
    rng, start = random.Random(2), datetime.datetime(2025, 1, 2, tzinfo=datetime.timezone.utc)
    steps = [HALF_HOUR, HALF_HOUR + MICRO, HALF_HOUR - MICRO, WEEK, WEEK + MICRO, WEEK - MICRO, datetime.timedelta(0), HOUR]
    rows = []
    for page in (2007, 2008, 2009):
        at = start
        for i in range(60):
            at += rng.choice(steps)
            row = event(page, i, event_id=rng.randint(1, 6))
            rows += [(*row[:3], at, *row[4:])] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return events_df(spark, rows)


def parts(df, folder, n=5):
    df.repartition(n).write.parquet(folder)
    return folder


def test_bursts(spark, edge_rows, scratch_dir):
    source, out = parts(edge_rows, f"{scratch_dir}/in"), f"{scratch_dir}/out"
    found = arrivals.streaming_landing_sessions(spark, "", source, out, max_files=1)
    expected = plain_bursts(edge_rows.collect())
    assert found.columns == ["page_year", "first_landed", "last_landed", "landed_rows"]
    assert sorted(map(tuple, found.collect())) == expected
    # the newest reports hold every burst that has ended, and a rerun without new rows adds none
    reports = spark.read.parquet(f"{out}/reports")
    n, newest = reports.count(), max(e[2] for e in expected)
    ended = {e for e in expected if newest - e[2] > HALF_HOUR}
    assert ended <= {tuple(r)[:4] for r in reports.collect()} and reports.filter("corrected").count() > 0
    assert sorted(map(tuple, arrivals.streaming_landing_sessions(spark, "", source, out).collect())) == expected
    assert spark.read.parquet(f"{out}/reports").count() == n


def test_news(spark, edge_rows, scratch_dir):
    source, out = parts(edge_rows, f"{scratch_dir}/in"), f"{scratch_dir}/out"
    found = arrivals.streaming_first_landings(spark, "", source, out, max_files=1)
    assert sorted(tuple(r) for r in found.collect()) == plain_news(edge_rows.collect())
    passed = sorted((r.event_id, r.landed_at) for r in spark.read.parquet(f"{out}/passed").collect())
    assert {e for e, _ in passed} == {r.event_id for r in edge_rows.select("event_id").distinct().collect()}
    assert all(a[0] != b[0] or b[1] - a[1] > WEEK for a, b in zip(passed, passed[1:]))


@pytest.mark.parametrize("fetches_first", [True, False])
def test_delays(spark, edge_rows, scratch_dir, fetches_first):
    start = edge_rows.filter("page_year = 2008").agg(F.min("landed_at")).first()[0]
    fetches = spark.createDataFrame([(2008, 500, start + HOUR), (2009, 200, start + 30 * WEEK), (1999, 200, start)],
                                    "page_year int, status_code int, fetched_at timestamp")
    source, status, out = f"{scratch_dir}/in", f"{scratch_dir}/status", f"{scratch_dir}/out"
    late, early = (edge_rows, fetches) if fetches_first else (fetches, edge_rows)
    where = {id(edge_rows): source, id(fetches): status}
    late.limit(0).write.parquet(where[id(late)])
    early.repartition(3).write.parquet(where[id(early)])
    arrivals.streaming_fetch_delay(spark, "", source, status, out, max_files=1)
    late.repartition(3).write.mode("append").parquet(where[id(late)])  # the job stopped and goes on
    found = arrivals.streaming_fetch_delay(spark, "", source, status, out, max_files=1)
    expected = plain_delays(edge_rows.collect(), fetches.collect())
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    reports = [tuple(r)[:7] for r in spark.read.parquet(f"{out}/reports").collect()]
    newest = max(e[3] for e in expected)
    assert sorted((r for r in reports if r[4]), key=str) == [e for e in expected if e[4]]
    due = [e for e in expected if not e[4] and newest - e[3] > HOUR]
    assert len([r for r in reports if not r[4] and r in set(due)]) == len(due)


def test_the_feed(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    rows = read_table(spark, root, "scoreboard_events").select("event_id", "page_year", "event_pos", "landed_at").collect()
    out = f"{scratch_dir}/out"
    assert sorted(map(tuple, arrivals.streaming_landing_sessions(spark, root, out_dir=out + "1").collect())) == plain_bursts(rows)
    assert sorted(map(tuple, arrivals.streaming_first_landings(spark, root, out_dir=out + "2").collect())) == plain_news(rows)
    found = arrivals.streaming_fetch_delay(spark, root, out_dir=out + "3").collect()
    assert sorted(map(tuple, found), key=str) == plain_delays(rows, read_table(spark, root, "page_status").collect())

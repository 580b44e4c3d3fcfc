"""Aggregates along an order, with blocks so short that groups and frames cross many of them. Rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from scorebook.operators.running import over_last_rows, so_far


@pytest.fixture(scope="module")
def rows():
    """A group with a third of the rows, small ones, ties in the order and nulls in the values."""
    rng = random.Random(3)
    return [(rng.choice("hhhhabcdef"), i // 2, i, rng.choice([None, 1, 2, 5])) for i in range(400)]


def grouped(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1], r[2])):
        groups.setdefault(row[0], []).append(row)
    return groups


@pytest.mark.parametrize("block_rows", [7, 64, 1000])
def test_frames_reach_into_the_block_before(spark, rows, block_rows):
    df = spark.createDataFrame(rows, "g string, at long, id long, v long")
    found = over_last_rows(df, ["g"], ["at", "id"], 5, {"s": F.sum("v"), "n": F.count(F.lit(1))}, "no", block_rows)
    expected = []
    for members in grouped(rows).values():
        for i, row in enumerate(members):
            values = [r[3] for r in members[max(0, i - 4):i + 1]]
            known = [v for v in values if v is not None]
            expected.append((*row, i + 1, sum(known) if known else None, len(values)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("block_rows", [7, 64, 1000])
def test_running_totals_are_handed_on(spark, rows, block_rows):
    df = spark.createDataFrame(rows, "g string, at long, id long, v long")
    found = so_far(df, ["g"], ["at", "id"], {"s": "v"}, {"m": "v"}, block_rows)
    expected = []
    for members in grouped(rows).values():
        for i, row in enumerate(members):
            known = [r[3] for r in members[:i + 1] if r[3] is not None]
            expected.append((*row, sum(known), max(known, default=None)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_a_frame_longer_than_a_block_is_refused(spark):
    with pytest.raises(ValueError):
        over_last_rows(spark.range(3), ["id"], ["id"], 9, {}, "no", block_rows=8)


def test_no_rows(spark):
    df = spark.createDataFrame([], "g string, at long, v long")
    assert so_far(df, ["g"], ["at"], {"s": "v"}, {}).isEmpty()
    assert over_last_rows(df, ["g"], ["at"], 3, {"s": F.sum("v")}, "no").isEmpty()

"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from scorebook.plans import feed, franchises, listing, load, scorelines, warehouse
from scorebook.sql import reference_sql
from tests.helpers import assert_same, duckdb_rows, spark_rows

TABLES = ["scoreboard_events", "page_status", "games", "teams", "seasons", "team_aliases", "scoreline_requests"]
MODULES = (feed, load, warehouse, listing, scorelines, franchises)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    actual = spark_rows(job(name)(spark, root))
    expected = duckdb_rows(reference_sql()[name], root, TABLES)
    columns = list(expected[0].keys()) if expected else []
    if actual:
        assert list(actual[0].keys()) == columns or not expected
    assert_same(expected, actual, columns)

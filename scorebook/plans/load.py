"""Loading extracted games into the warehouse.

Order of work: validate every row, write the quarantine (or, in strict mode,
stop with nothing written), add new teams, add new seasons, then append games.
All writes go to batch partitions of the warehouse (see ``Warehouse``), so a
stopped load rerun with the same ``load_id`` ends as one clean run would.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.constants import DEFAULT_SEASONS
from scorebook.operators import load as ops
from scorebook.operators.feed import extract_games
from scorebook.plans.feed import extracted
from scorebook.schemas import LOAD_REJECT
from scorebook.session import job_dir
from scorebook.sources.jdbc import export_tables
from scorebook.sources.tables import read_feed, read_page_status
from scorebook.sources.warehouse import Warehouse


class LoadRejected(Exception):
    """A strict load found rows breaking the load rules; nothing was written."""

    def __init__(self, violations: DataFrame):
        super().__init__("extracted rows break load rules; nothing was written")
        self.violations = violations


@dataclass
class LoadResult:
    games: DataFrame
    teams: DataFrame
    seasons: DataFrame
    rejects: DataFrame


def default_load_id(seasons: Iterable[int] | None) -> str:
    years = sorted(set(DEFAULT_SEASONS if seasons is None else seasons))
    return "seasons-" + hashlib.sha1(",".join(map(str, years)).encode()).hexdigest()[:12]


def load(extracted_games: DataFrame, warehouse: Warehouse, load_id: str,
         on_violation: str = "quarantine") -> LoadResult:
    """Load extracted games into ``warehouse`` as batch ``load_id``.

    ``on_violation="quarantine"`` writes broken rows to the quarantine table and
    loads the rest; ``"fail"`` raises LoadRejected before any write.
    """
    spark = extracted_games.sparkSession
    batch = extracted_games.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = ops.load_rejects(batch)
        if on_violation == "fail":
            if not rejects.isEmpty():
                raise LoadRejected(rejects)
        else:
            warehouse.write_batch(rejects, "load_rejects", load_id)
        valid = ops.valid_rows(batch)

        stored_teams = warehouse.table(spark, "teams", hide_load=load_id)
        warehouse.write_batch(ops.new_teams(valid, stored_teams), "teams", load_id)
        stored_seasons = warehouse.table(spark, "seasons", hide_load=load_id)
        warehouse.write_batch(ops.new_seasons(valid, stored_seasons), "seasons", load_id)

        teams = stored_teams.unionByName(warehouse.batch(spark, "teams", load_id))
        seasons = stored_seasons.unionByName(warehouse.batch(spark, "seasons", load_id))
        first_id = warehouse.reserve_game_ids(spark, load_id, valid.count())
        warehouse.write_batch(ops.resolve_games(valid, teams, seasons, first_id), "games", load_id)
    finally:
        batch.unpersist()
    return LoadResult(games=warehouse.batch(spark, "games", load_id),
                      teams=warehouse.table(spark, "teams"), seasons=warehouse.table(spark, "seasons"),
                      rejects=warehouse.batch(spark, "load_rejects", load_id))


def warehouse_for(spark: SparkSession, root: str, job: str) -> Warehouse:
    """A warehouse whose stored tables are those under ``root``, with writes in the job's folder."""
    return Warehouse(root=job_dir(spark, job, root), base=root)


def load_warehouse(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                   load_id: str | None = None) -> DataFrame:
    """Extract, validate and load; returns the appended games."""
    wh = warehouse_for(spark, root, "load_warehouse")
    return load(extracted(spark, root, seasons), wh, load_id or default_load_id(seasons)).games


def reset_warehouse(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Empty a warehouse and return its rows per table, all zero."""
    warehouse.reset(spark)
    counts = [warehouse.table(spark, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name in ("games", "teams", "seasons")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def rebuild_warehouse(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Reset the job's warehouse and load the whole feed into it with kickoff dates; returns the games."""
    wh = Warehouse(root=job_dir(spark, "rebuild_warehouse", root))
    wh.reset(spark)
    games = extract_games(read_feed(spark, root), read_page_status(spark, root), seasons, with_date=True)
    return load(games, wh, "rebuild").games


def load_rejects(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Extracted rows the load quarantines, one row per broken rule, written to the quarantine."""
    wh = warehouse_for(spark, root, "load_rejects")
    load_id = default_load_id(seasons)
    wh.write_batch(ops.load_rejects(extracted(spark, root, seasons)), "load_rejects", load_id)
    return wh.batch(spark, "load_rejects", load_id)


def load_warehouse_strict(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                          load_id: str | None = None) -> DataFrame:
    """All-or-nothing load. Returns the violations that stopped it (empty when it loaded).

    ``load`` raises LoadRejected, leaving every table as it was; this report
    catches it and returns the violations.
    """
    wh = warehouse_for(spark, root, "load_warehouse_strict")
    try:
        load(extracted(spark, root, seasons), wh, load_id or default_load_id(seasons), on_violation="fail")
    except LoadRejected as rejected:
        return rejected.violations
    return spark.createDataFrame([], LOAD_REJECT)


def upsert_teams(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Teams after adding the new club names of valid extracted rows; stored rows keep their ids."""
    wh = warehouse_for(spark, root, "upsert_teams")
    load_id = default_load_id(seasons)
    valid = ops.valid_rows(extracted(spark, root, seasons))
    wh.write_batch(ops.new_teams(valid, wh.table(spark, "teams", hide_load=load_id)), "teams", load_id)
    return wh.table(spark, "teams")


def upsert_seasons(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Seasons after adding the new (year, type) pairs of valid extracted rows."""
    wh = warehouse_for(spark, root, "upsert_seasons")
    load_id = default_load_id(seasons)
    valid = ops.valid_rows(extracted(spark, root, seasons))
    wh.write_batch(ops.new_seasons(valid, wh.table(spark, "seasons", hide_load=load_id)), "seasons", load_id)
    return wh.table(spark, "seasons")


def export_warehouse_jdbc(spark: SparkSession, root: str, url: str, properties: dict[str, str] | None = None,
                          seasons: Iterable[int] | None = None) -> LoadResult:
    """Load the feed, then append the teams, seasons and games that the load added to a database over JDBC.

    The database holds the tables as they were before the load, so rows it has are not sent again.
    """
    wh = warehouse_for(spark, root, "export_warehouse_jdbc")
    load_id = default_load_id(seasons)
    result = load(extracted(spark, root, seasons), wh, load_id)
    export_tables({name: wh.batch(spark, name, load_id) for name in ("teams", "seasons", "games")}, url, properties)
    return result

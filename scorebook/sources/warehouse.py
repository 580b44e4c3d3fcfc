"""The results warehouse: teams, seasons and games as Parquet tables.

A warehouse has an optional read-only base (tables as ``<base>/<name>.parquet``)
and a writable root. Every load appends its rows to the root as its own batch,
a partition ``load_id=<id>`` of each table. Writing a batch replaces only that
partition, so a load that stopped half-way and is run again with the same id
ends with exactly the tables of one clean run: while it runs, its own earlier
partial batch is hidden from the rows it treats as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from pyspark.sql.types import StringType

from scorebook.schemas import TABLES, with_field
from scorebook.sources.tables import read_if_written, table_path

BATCH_COLUMN = "load_id"


@dataclass(frozen=True)
class Warehouse:
    root: str
    base: str | None = None

    def _batches(self, spark: SparkSession, name: str) -> DataFrame | None:
        schema = with_field(TABLES[name], BATCH_COLUMN, StringType())
        return read_if_written(spark, table_path(self.root, name), schema)

    def table(self, spark: SparkSession, name: str, hide_load: str | None = None) -> DataFrame:
        """All stored rows of a table: the base plus every written batch.

        ``hide_load`` leaves out one batch, the one a running load is rewriting.
        """
        columns = TABLES[name].fieldNames()
        parts = []
        if self.base is not None and name != "game_ids":
            parts.append(spark.read.schema(TABLES[name]).parquet(table_path(self.base, name)))
        batches = self._batches(spark, name)
        if batches is not None:
            if hide_load is not None:
                batches = batches.filter(F.col(BATCH_COLUMN) != hide_load)
            parts.append(batches.select(*columns))
        if not parts:
            return spark.createDataFrame([], TABLES[name])
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def batch(self, spark: SparkSession, name: str, load_id: str) -> DataFrame:
        """The rows one load appended to a table."""
        batches = self._batches(spark, name)
        if batches is None:
            return spark.createDataFrame([], TABLES[name])
        return batches.filter(F.col(BATCH_COLUMN) == load_id).select(*TABLES[name].fieldNames())

    def appended(self, spark: SparkSession, name: str, prefix: str = "") -> DataFrame:
        """Rows appended by every load whose id starts with ``prefix`` (the base left out)."""
        batches = self._batches(spark, name)
        if batches is None:
            return spark.createDataFrame([], TABLES[name])
        return batches.filter(F.col(BATCH_COLUMN).startswith(prefix)).select(*TABLES[name].fieldNames())

    def reset(self, spark: SparkSession) -> None:
        """Drop every batch of the three tables and all reserved ids, leaving empty tables with their declared columns.

        The read-only base is untouched; a warehouse to be rebuilt has none.
        """
        for name in ("games", "teams", "seasons", "game_ids"):
            schema = with_field(TABLES[name], BATCH_COLUMN, StringType())
            (spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(BATCH_COLUMN)
             .parquet(table_path(self.root, name)))

    def reserve_game_ids(self, spark: SparkSession, load_id: str, rows: int) -> int:
        """Set ``rows`` game ids aside for a load and return the first of them.

        Ids follow the highest one that any other load set aside. Only the first
        load of a warehouse scans the stored games. A stopped load that is run again
        gets the same ids.
        """
        def highest(df: DataFrame, column: str) -> int | None:
            return df.agg(F.max(column)).first()[0]

        reserved = highest(self.table(spark, "game_ids", hide_load=load_id), "highest")
        if reserved is None:
            reserved = highest(self.table(spark, "games", hide_load=load_id), "game_id") or 0
        self.write_batch(spark.range(1).select(F.lit(reserved + rows).cast("long").alias("highest")), "game_ids", load_id)
        return reserved + 1

    def write_batch(self, df: DataFrame, name: str, load_id: str) -> None:
        """Append ``df`` as batch ``load_id`` of a table, replacing an earlier try of it, even by no rows."""
        (df.select(*TABLES[name].fieldNames()).write.mode("overwrite")
         .parquet(f"{table_path(self.root, name)}/{BATCH_COLUMN}={load_id}"))


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write a whole table to ``<root>/<name>.parquet``, replacing what was there."""
    df.write.mode("overwrite").parquet(table_path(root, name))

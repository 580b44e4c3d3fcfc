"""Parquet tables laid out as ``<root>/<name>.parquet``, read with fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (nested fields included)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A written table, or None while nothing exists at its path; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed scoreboard feed, one row per landed event."""
    return read_table(spark, root, "scoreboard_events")


def read_page_status(spark: SparkSession, root: str) -> DataFrame:
    """The page fetch log, one row per calendar-year page."""
    return read_table(spark, root, "page_status")

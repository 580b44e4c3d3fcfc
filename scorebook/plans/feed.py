"""Jobs over the landed scoreboard feed: flatten, label, extract, account, snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import feed as ops
from scorebook.session import job_dir
from scorebook.sources.snapshot import (
    read_snapshot_document,
    write_snapshot_document,
    write_snapshot_folder,
)
from scorebook.sources.tables import read_feed, read_page_status


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Every landed event as one typed row, unfiltered."""
    return ops.flatten_events(read_feed(spark, root))


def event_round_labels(spark: SparkSession, root: str) -> DataFrame:
    """Headline label, round and all-star flag of every counted event."""
    return ops.event_round_labels(read_feed(spark, root))


def extracted(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Extracted games of the requested seasons, as a lazy plan (nothing written)."""
    return ops.extract_games(read_feed(spark, root), read_page_status(spark, root), seasons)


def extract_games(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                  snapshot_dir: str | None = None) -> DataFrame:
    """Extract games and write the snapshot folder; returns the games as stored.

    A rerun overwrites the snapshot with the same content.
    """
    path = snapshot_dir or job_dir(spark, "extract_games", root) + "/snapshot"
    write_snapshot_folder(extracted(spark, root, seasons), path)
    return spark.read.parquet(f"{path}/games").select(*ops.EXTRACT_COLUMNS)


def extracted_teams(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Distinct raw club names of extracted games."""
    return ops.extracted_teams(extracted(spark, root, seasons))


def extracted_seasons(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Distinct (year, type) pairs of extracted games."""
    return ops.extracted_seasons(extracted(spark, root, seasons))


def season_page_status(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Each requested season as complete, partial or missing."""
    return ops.season_page_status(read_page_status(spark, root), seasons)


def extract_drop_reasons(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Landed rows kept or left out, counted by the first reason."""
    return ops.drop_reasons(read_feed(spark, root), read_page_status(spark, root), seasons)


def repeated_events(spark: SparkSession, root: str) -> DataFrame:
    """Events landed more than once."""
    return ops.repeated_events(read_feed(spark, root))


def extract_round_counts(spark: SparkSession, root: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """Extracted games per season year, type and round."""
    return ops.round_counts(extracted(spark, root, seasons))


def snapshot_roundtrip(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                       path: str | None = None) -> DataFrame:
    """Write the one-document snapshot and read its games back with their positions."""
    target = path or job_dir(spark, "snapshot_roundtrip", root) + "/snapshot.json"
    games = extracted(spark, root, seasons)
    write_snapshot_document(games, ops.extracted_teams(games), ops.extracted_seasons(games), target)
    return read_snapshot_document(spark, target)

"""Season results listings: rows for analysis and one JSON document per season."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import SEASON_LISTING
from scorebook.operators.listing import listing_fragments, season_listing, write_documents
from scorebook.session import job_dir
from scorebook.sources.tables import read_feed, read_page_status


def write_season_documents(listing: DataFrame, path: str, replace: str = "static") -> None:
    """One document per listed season under ``path/season_year=<Y>/``."""
    write_documents(listing_fragments(listing), "season_year", ["part", "bucket_order", "pos"], path, replace)


def _results(spark: SparkSession, root: str, seasons, era_aware: bool, job: str, out_dir: str | None):
    """Compute the listing once into a table, then write the documents from that table."""
    target = out_dir or job_dir(spark, job, root)
    listing = season_listing(read_feed(spark, root), read_page_status(spark, root), seasons, era_aware)
    listing.write.mode("overwrite").parquet(f"{target}/listing")
    stored = spark.read.schema(SEASON_LISTING).parquet(f"{target}/listing")
    write_season_documents(stored, f"{target}/documents")
    return stored


def season_results(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Listing of the requested seasons (default 2022-2024), weeks 4 and 5 as Super Bowl and Pro Bowl."""
    return _results(spark, root, seasons, False, "season_results", out_dir)


def season_results_era_aware(spark: SparkSession, root: str, seasons: Iterable[int] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Listing with post-season weeks 4 and 5 swapped from 2009 on, when the all-star game moved."""
    return _results(spark, root, seasons, True, "season_results_era_aware", out_dir)

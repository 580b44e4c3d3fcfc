"""From landed scoreboard events to flat game records.

The feed is one row per landed event; a calendar-year page holds games of
several seasons, so season Y is read from page Y and page Y+1. Everything here
is narrow (filters and projections) except two broadcast joins against the set
of failed pages, which is bounded by the number of calendar years requested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from scorebook.constants import DEFAULT_SEASONS, GOOD_STATUS, SEASON_TYPES
from scorebook.functions.rounds import all_star_dropped, headline_label, round_type
from scorebook.functions.scores import is_digits, season_number

FLAT_COLUMNS = ["event_id", "page_year", "event_pos", "season_year", "slug", "week",
                "home_team", "away_team", "home_score", "away_score"]

EXTRACT_COLUMNS = ["season_year", "season_type", "home_team", "away_team", "home_score",
                   "away_score", "week", "round_type", "page_year", "event_pos"]


def flatten_events(events: DataFrame, keep_notes: bool = False) -> DataFrame:
    """One typed row per landed event: season, week and the two positional sides.

    Competitor 0 of the first competition is home and competitor 1 away; any
    missing list element or field gives null. Nothing is trimmed or recased.
    """
    first = F.get(F.col("competitions"), 0)
    home = F.get(first["competitors"], 0)
    away = F.get(first["competitors"], 1)
    cols = [
        F.col("event_id"), F.col("page_year"), F.col("event_pos"),
        F.col("season.year").alias("season_year"), F.col("season.slug").alias("slug"),
        F.col("week.number").alias("week"),
        home["team"]["displayName"].alias("home_team"), away["team"]["displayName"].alias("away_team"),
        home["score"].alias("home_score"), away["score"].alias("away_score"),
    ]
    if keep_notes:
        cols += [first["notes"].alias("notes"), F.col("date").alias("landed_date"), F.col("landed_at")]
    return events.select(*cols)


def _seasons(seasons: Iterable[int] | None) -> list[int]:
    return sorted(set(DEFAULT_SEASONS if seasons is None else (int(y) for y in seasons)))


def failed_pages(page_status: DataFrame, first_year: int | None = None,
                 last_year: int | None = None) -> DataFrame:
    """Page years whose fetch did not succeed; a page without a status row counts as good.

    The result has at most one row per calendar year in the range, so it is
    safe to broadcast.
    """
    bad = page_status.filter(F.col("status_code").isNull() | (F.col("status_code") != GOOD_STATUS))
    if first_year is not None:
        bad = bad.filter(F.col("page_year").between(first_year, last_year))
    return bad.select("page_year").distinct()


def annotate_feed(events: DataFrame, page_status: DataFrame, seasons: Iterable[int] | None = None,
                  page_range: bool = False) -> DataFrame:
    """Flat events plus the facts the extract filters on.

    Adds ``season`` (the requested season Y the row can belong to, or null),
    ``own_page_ok``, ``season_page_ok``, ``type_ok``, ``label``, ``round_type``
    and ``dropped`` (the all-star game). With ``page_range`` only pages that a
    requested season reads are scanned, a filter that reaches the Parquet scan.
    """
    years = _seasons(seasons)
    lo, hi = years[0], years[-1] + 1
    if page_range:
        events = events.filter(F.col("page_year").between(lo, hi))
    flat = flatten_events(events, keep_notes=True)
    year_num = season_number(F.col("season_year"))
    season = F.when(
        year_num.isin(years)
        & (year_num.cast("string") == F.col("season_year"))
        & ((F.col("page_year") == year_num) | (F.col("page_year") == year_num + 1)),
        year_num)
    flat = flat.withColumn("season", season)
    bad = F.broadcast(failed_pages(page_status, None if not page_range else lo, hi)
                      .withColumn("_bad", F.lit(True)))
    own_bad = bad.withColumnRenamed("page_year", "_own_page").withColumnRenamed("_bad", "_own_bad")
    season_bad = bad.withColumnRenamed("page_year", "_season_page").withColumnRenamed("_bad", "_season_bad")
    joined = (flat.join(own_bad, flat["page_year"] == own_bad["_own_page"], "left")
              .join(season_bad, flat["season"] == season_bad["_season_page"], "left"))
    label = headline_label(F.col("notes"))
    return (joined
            .withColumn("own_page_ok", F.col("_own_bad").isNull())
            .withColumn("season_page_ok", F.col("_season_bad").isNull())
            .withColumn("type_ok", F.col("slug").isin(*SEASON_TYPES).eqNullSafe(F.lit(True)))
            .withColumn("label", label)
            .withColumn("dropped", all_star_dropped(F.col("slug"), F.col("week"), F.col("season")))
            .withColumn("round_type", round_type(F.col("slug"), F.col("week"), F.col("season"), F.col("label")))
            .drop("_own_page", "_own_bad", "_season_page", "_season_bad", "notes"))


def select_season_rows(events: DataFrame, page_status: DataFrame,
                       seasons: Iterable[int] | None = None) -> DataFrame:
    """Rows a requested season reads: good pages, exact season text, counted season types."""
    annotated = annotate_feed(events, page_status, seasons, page_range=True)
    return annotated.filter(F.col("season").isNotNull() & F.col("own_page_ok")
                            & F.col("season_page_ok") & F.col("type_ok"))


def extract_games(events: DataFrame, page_status: DataFrame,
                  seasons: Iterable[int] | None = None, with_date: bool = False,
                  with_landing: bool = False) -> DataFrame:
    """Flat game records of the requested seasons (default 1946-2024).

    Season Y reads page Y when it was fetched, and page Y+1 when both were.
    Rows keep their season text exactly as sent, their positional sides and
    raw scores, a week and a round; the all-star game is left out. Repeated
    landed rows stay separate games, as in the feed. ``with_date`` adds the
    kickoff as the feed writes it (``landed_date``), ``with_landing`` the event and
    when the row was landed (``event_id``, ``landed_at``).
    """
    rows = select_season_rows(events, page_status, seasons).filter(~F.col("dropped"))
    return rows.select(
        "season_year", F.col("slug").alias("season_type"), "home_team", "away_team",
        "home_score", "away_score", "week", "round_type", "page_year", "event_pos",
        *(["landed_date"] if with_date else []), *(["event_id", "landed_at"] if with_landing else []))


def event_round_labels(events: DataFrame) -> DataFrame:
    """Headline label and round of every counted event whose season year is all digits."""
    flat = flatten_events(events, keep_notes=True)
    year = season_number(F.col("season_year"))
    rows = flat.filter(F.col("slug").isin(*SEASON_TYPES) & is_digits(F.col("season_year")))
    label = headline_label(F.col("notes"))
    return rows.select(
        "page_year", "event_pos", year.alias("season_year"), F.col("slug").alias("season_type"), "week",
        label.alias("headline_label"),
        round_type(F.col("slug"), F.col("week"), year, label).alias("round_type"),
        all_star_dropped(F.col("slug"), F.col("week"), year).alias("dropped"))


def extracted_teams(games: DataFrame) -> DataFrame:
    """Distinct raw club names on either side of extracted games."""
    names = games.select(F.explode(F.array("home_team", "away_team")).alias("name"))
    return names.filter(F.col("name").isNotNull()).distinct()


def extracted_seasons(games: DataFrame) -> DataFrame:
    """Distinct (season year text, season type) pairs of extracted games."""
    return games.select(F.col("season_year").alias("year"), F.col("season_type").alias("type")).distinct()


def season_page_status(page_status: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Each requested season as complete, partial or missing, from its two pages' fetches."""
    spark = page_status.sparkSession
    years = spark.createDataFrame([(y,) for y in _seasons(seasons)], "season_year int")
    codes = page_status.select("page_year", "status_code")
    own = codes.withColumnRenamed("page_year", "_p1").withColumnRenamed("status_code", "page_code")
    nxt = codes.withColumnRenamed("page_year", "_p2").withColumnRenamed("status_code", "next_page_code")
    joined = (years.join(F.broadcast(own), years["season_year"] == own["_p1"], "left")
              .join(F.broadcast(nxt), years["season_year"] + 1 == nxt["_p2"], "left"))

    def good(code):
        return code.isNull() | (code == GOOD_STATUS)

    status = (F.when(~good(F.col("page_code")), F.lit("missing"))
              .when(~good(F.col("next_page_code")), F.lit("partial"))
              .otherwise(F.lit("complete")))
    return joined.select("season_year", status.alias("status"), "page_code", "next_page_code")


def drop_reasons(events: DataFrame, page_status: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Count landed rows kept as games and rows left out, by the first reason that excludes them."""
    annotated = annotate_feed(events, page_status, seasons)
    reason = (F.when(~F.col("own_page_ok"), F.lit("page_failed"))
              .when(F.col("season").isNull(), F.lit("season_window"))
              .when(~F.col("season_page_ok"), F.lit("season_page_failed"))
              .when(~F.col("type_ok"), F.lit("season_type"))
              .when(F.col("dropped"), F.lit("all_star"))
              .otherwise(F.lit("kept")))
    return annotated.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def repeated_events(events: DataFrame) -> DataFrame:
    """Events landed more than once: row and page counts, and whether all copies are equal.

    Events are counted first and only rows of repeated ones are compared, by a
    SHA-256 of the whole row, so that no nested row is shuffled for events that
    landed once. JSON keeps null fields, so a missing value differs from an empty
    one, and gets timestamps as microseconds, which its own format would cut.
    """
    repeated = (events.groupBy("event_id").agg(F.count(F.lit(1)).alias("landed_rows")).filter(F.col("landed_rows") > 1))
    exact = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in events.dtypes]
    whole = F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256)
    return (events.join(repeated.select("event_id"), "event_id", "left_semi")
            .select("event_id", "page_year", whole.alias("_row")).groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("landed_rows"), F.size(F.collect_set("page_year")).cast("long").alias("pages"),
                 (F.min("_row") == F.max("_row")).alias("identical")))


def round_counts(games: DataFrame) -> DataFrame:
    """Extracted games per season year, season type and round."""
    return games.groupBy("season_year", "season_type", "round_type").agg(F.count(F.lit(1)).alias("games"))

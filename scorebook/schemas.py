"""Explicit schemas for every table the library reads or writes.

Reading with a fixed schema keeps types stable (scores stay text in the feed,
because the feed sends them as text) and lets Spark prune nested columns.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMPETITOR = StructType([
    StructField("score", StringType()),
    StructField("team", StructType([StructField("displayName", StringType())])),
])

NOTE = StructType([StructField("type", StringType()), StructField("headline", StringType())])

COMPETITION = StructType([
    StructField("competitors", ArrayType(COMPETITOR)),
    StructField("notes", ArrayType(NOTE)),
])

# One scoreboard event as the feed sends it.
EVENT_FIELDS = [
    StructField("name", StringType()),
    StructField("date", StringType()),
    StructField("season", StructType([StructField("year", StringType()), StructField("slug", StringType())])),
    StructField("week", StructType([StructField("number", IntegerType())])),
    StructField("competitions", ArrayType(COMPETITION)),
]

# Landed feed: one row per event, with the page it came from and its place on that page.
SCOREBOARD_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("page_year", IntegerType()),
    StructField("event_pos", LongType()),
    StructField("landed_at", TimestampType()),
    *EVENT_FIELDS,
])

# A raw scoreboard page document, as fetched for one calendar year.
SCOREBOARD_PAGE = StructType([
    StructField("events", ArrayType(StructType([StructField("id", StringType()), *EVENT_FIELDS]))),
])

PAGE_STATUS = StructType([
    StructField("page_year", IntegerType()),
    StructField("status_code", IntegerType()),
    StructField("fetched_at", TimestampType()),
])

TEAMS = StructType([StructField("team_id", LongType()), StructField("name", StringType())])

SEASONS = StructType([
    StructField("season_id", LongType()),
    StructField("year", IntegerType()),
    StructField("type", StringType()),
])

GAMES = StructType([
    StructField("game_id", LongType()),
    StructField("season_id", LongType()),
    StructField("home_team_id", LongType()),
    StructField("away_team_id", LongType()),
    StructField("home_score", IntegerType()),
    StructField("away_score", IntegerType()),
    StructField("date", TimestampType()),
    StructField("week", IntegerType()),
    StructField("round", StringType()),
])

TEAM_ALIASES = StructType([StructField("name", StringType()), StructField("franchise", StringType())])

SCORELINE_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("home_score", IntegerType()),
    StructField("away_score", IntegerType()),
    StructField("asked_at", TimestampType()),
])

TABLES = {
    "scoreboard_events": SCOREBOARD_EVENTS,
    "page_status": PAGE_STATUS,
    "teams": TEAMS,
    "seasons": SEASONS,
    "games": GAMES,
    "team_aliases": TEAM_ALIASES,
    "scoreline_requests": SCORELINE_REQUESTS,
}

# Flat extracted game, the extract's output and the load's input.
EXTRACTED_GAME = StructType([
    StructField("season_year", StringType()),
    StructField("season_type", StringType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_score", StringType()),
    StructField("away_score", StringType()),
    StructField("week", IntegerType()),
    StructField("round_type", StringType()),
    StructField("page_year", IntegerType()),
    StructField("event_pos", LongType()),
])

LOAD_REJECT = StructType([
    StructField("page_year", IntegerType()),
    StructField("event_pos", LongType()),
    StructField("rule", StringType()),
    StructField("value", StringType()),
])

# Quarantined load rows are stored like the other warehouse tables.
TABLES["load_rejects"] = LOAD_REJECT

# The highest game id each load may use, so that the next load need not scan the stored games.
TABLES["game_ids"] = StructType([StructField("highest", LongType())])

# Snapshot document: the three extract outputs in one JSON object. Week is read as
# text because the document holds a number or the word for an unknown week.
SNAPSHOT_GAME = StructType([
    StructField("season_year", StringType()),
    StructField("season_type", StringType()),
    StructField("home_team", StringType()),
    StructField("away_team", StringType()),
    StructField("home_score", StringType()),
    StructField("away_score", StringType()),
    StructField("week", StringType()),
    StructField("round_type", StringType()),
])

SEASON_LISTING = StructType([
    StructField("season_year", IntegerType()),
    StructField("section", StringType()),
    StructField("bucket", StringType()),
    StructField("bucket_order", IntegerType()),
    StructField("pos", IntegerType()),
    StructField("line", StringType()),
])


def with_field(schema: StructType, name: str, data_type) -> StructType:
    """A copy of ``schema`` with one more field (StructType.add would change it in place)."""
    return StructType([*schema.fields, StructField(name, data_type)])

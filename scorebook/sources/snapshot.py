"""The extract snapshot in two forms.

* A snapshot folder: ``games/``, ``teams/`` and ``seasons/`` as Parquet, games
  range-sorted in feed order. Every part is written in parallel; this is the
  form to use at scale.
* A snapshot document: one JSON object ``{"teams": [...], "seasons": [...],
  "games": [...]}`` for exchange with other tools, one element a line. It is
  written by many tasks as part files that spell the object when joined in the
  order of their names, and read back line by line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from scorebook.constants import UNKNOWN_WEEK
from scorebook.schemas import SNAPSHOT_GAME
from scorebook.operators.sequence import number_rows

FEED_ORDER = ["season_year", "page_year", "event_pos"]
GAME_FIELDS = ["season_year", "season_type", "home_team", "away_team", "home_score", "away_score",
               "week", "round_type"]


def write_snapshot_folder(games: DataFrame, path: str) -> None:
    """Write games in feed order, then the teams and seasons they name; replaces an earlier snapshot."""
    games = games.persist(StorageLevel.MEMORY_AND_DISK)
    (games.withColumn("_tie", F.rand(23)).orderBy(*FEED_ORDER, "_tie").drop("_tie")
     .write.mode("overwrite").parquet(f"{path}/games"))
    games.unpersist()
    stored = games.sparkSession.read.parquet(f"{path}/games")
    teams = (stored.select(F.explode(F.array("home_team", "away_team")).alias("name"))
             .filter(F.col("name").isNotNull()).distinct())
    teams.orderBy("name").write.mode("overwrite").parquet(f"{path}/teams")
    seasons = stored.select(F.col("season_year").alias("year"), F.col("season_type").alias("type")).distinct()
    seasons.orderBy("year", "type").write.mode("overwrite").parquet(f"{path}/seasons")


def read_snapshot_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(games, teams, seasons) of a snapshot folder."""
    return (spark.read.parquet(f"{path}/games"), spark.read.parquet(f"{path}/teams"),
            spark.read.parquet(f"{path}/seasons"))


def _json_value(col):
    wrapped = F.to_json(F.array(col))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def _game_json(df: DataFrame):
    week = F.when(F.col("week").isNull(), F.lit('"' + UNKNOWN_WEEK + '"')).otherwise(F.col("week").cast("string"))
    pairs = []
    for field in GAME_FIELDS:
        value = week if field == "week" else _json_value(F.col(field))
        pairs.append(F.concat(F.lit('"' + field + '":'), value))
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def write_snapshot_document(games: DataFrame, teams: DataFrame, seasons: DataFrame, path: str) -> None:
    """Write the one-document snapshot: teams, seasons, then games in feed order.

    Elements are numbered with ``number_rows`` so each knows whether a comma
    leads it; the week of a game is a number, or "Unknown Week" when the feed
    gave none, which is how snapshot documents spell it.
    """
    t = number_rows(teams.select("name"), ["name"], name="idx", start=0)
    s = number_rows(seasons.select("year", "type"), ["year", "type"], name="idx", start=0)
    g = number_rows(games, FEED_ORDER, name="idx", start=0)

    def sep(text):
        return F.concat(F.when(F.col("idx") == 0, F.lit("")).otherwise(F.lit(",")), text)

    pieces = (t.select(F.lit(1).alias("part"), "idx", sep(_json_value(F.col("name"))).alias("value"))
              .unionByName(s.select(F.lit(3).alias("part"), "idx", sep(F.to_json(F.struct("year", "type")))
                                    .alias("value")))
              .unionByName(g.select(F.lit(5).alias("part"), "idx", sep(_game_json(g)).alias("value"))))
    spark = games.sparkSession
    marks = spark.createDataFrame([(0, 0, '{"teams":['), (2, 0, '],"seasons":['), (4, 0, '],"games":['),
                                   (6, 0, "]}")], "part int, idx long, value string")
    (pieces.unionByName(marks).repartitionByRange("part", "idx").sortWithinPartitions("part", "idx").select("value")
     .write.mode("overwrite").text(path))


def read_snapshot_document(spark: SparkSession, path: str) -> DataFrame:
    """Games of a snapshot document, one row per array element with its 0-based ``pos``."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"))
    element = F.ltrim("value", F.lit(","))
    # team elements are strings and season elements start with "year"
    games = lines.filter(element.startswith('{"season_year":')).select(
        F.from_json(element, SNAPSHOT_GAME).alias("g"), "_file", "_block", "_line")
    return number_rows(games, ["_file", "_block", "_line"], name="pos", start=0).select(
        "pos", *[F.col("g." + f).alias(f) for f in GAME_FIELDS if f not in ("week", "round_type")],
        F.col("g.week").try_cast("int").alias("week"), "g.round_type")

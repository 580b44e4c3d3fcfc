"""Streaming jobs end equal to their batch versions, across restarts and late rows."""

from collections import Counter

from pyspark.sql import functions as F

from scorebook.operators import feed, franchises, scorelines
from scorebook.operators.listing import season_listing
from scorebook.plans.load import load
from scorebook.sources.tables import read_table
from scorebook.sources.warehouse import Warehouse
from scorebook.streaming import jobs


def land_in_parts(df, folder, parts=3):
    """Write ``df`` as ``parts`` separate files, returning a function that lands the next one."""
    pieces = df.randomSplit([1.0] * parts, seed=5)
    state = {"next": 0}

    def land_next():
        i = state["next"]
        pieces[i].write.mode("append").parquet(folder)
        state["next"] = i + 1
    return land_next


def multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_streaming_extract_and_listing_with_restarts(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    events = read_table(spark, root, "scoreboard_events")
    # Late rows first: the part with the newest pages lands before older ones.
    ordered = events.orderBy(F.col("page_year").desc())
    landing = scratch_dir + "/landing"
    land = land_in_parts(ordered, landing, 3)
    for _ in range(3):
        land()
        extracted_so_far = jobs.streaming_extract(spark, root, source=landing, out_dir=scratch_dir + "/x")
        listing_so_far = jobs.streaming_season_results(spark, root, source=landing, out_dir=scratch_dir + "/l")
    page_status = read_table(spark, root, "page_status")
    batch = feed.extract_games(events, page_status)
    assert multiset(extracted_so_far, feed.EXTRACT_COLUMNS) == multiset(batch, feed.EXTRACT_COLUMNS)
    cols = ["season_year", "section", "bucket", "bucket_order", "pos", "line"]
    assert multiset(listing_so_far, cols) == multiset(season_listing(events, page_status), cols)


def test_streaming_counts_with_restarts(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    games = read_table(spark, root, "games")
    landing = scratch_dir + "/games"
    land = land_in_parts(games, landing, 3)
    for _ in range(3):
        land()
        freq = jobs.streaming_scoreline_frequency(spark, root, source=landing, out_dir=scratch_dir + "/f")
        totals = jobs.streaming_franchise_totals(spark, root, source=landing, out_dir=scratch_dir + "/t")
    assert multiset(freq, ["home_score", "away_score", "games"]) == \
        multiset(scorelines.scoreline_frequency(games), ["home_score", "away_score", "games"])
    log = franchises.franchise_game_log(games, read_table(spark, root, "teams"), read_table(spark, root, "seasons"),
                                        read_table(spark, root, "team_aliases"))
    assert multiset(totals, ["franchise", "games", "wins"]) == \
        multiset(franchises.franchise_totals(log), ["franchise", "games", "wins"])


def test_streaming_load_matches_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    events = read_table(spark, root, "scoreboard_events")
    landing = scratch_dir + "/landing"
    land = land_in_parts(events, landing, 2)
    for _ in range(2):
        land()
        streamed = jobs.streaming_load_warehouse(spark, root, source=landing, out_dir=scratch_dir + "/s")
    batch = load(feed.extract_games(events, read_table(spark, root, "page_status")),
                 Warehouse(root=scratch_dir + "/b", base=root), "batch")
    stored_max = read_table(spark, root, "games").agg(F.max("game_id")).first()[0]
    ids = [r.game_id for r in streamed.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max

    def named(result_games, wh_root):
        wh = Warehouse(root=wh_root, base=root)
        teams = wh.table(spark, "teams")
        seasons = wh.table(spark, "seasons")
        g = (result_games.join(seasons.select("season_id", "year", "type"), "season_id")
             .join(teams.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home")), "home_team_id")
             .join(teams.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away")), "away_team_id"))
        return multiset(g, ["year", "type", "home", "away", "home_score", "away_score", "week", "round"])

    assert named(streamed, scratch_dir + "/s") == named(batch.games, scratch_dir + "/b")
    rejected = Warehouse(root=scratch_dir + "/s").appended(spark, "load_rejects", "stream-")
    cols = ["page_year", "event_pos", "rule", "value"]
    assert multiset(rejected, cols) == multiset(batch.rejects, cols)

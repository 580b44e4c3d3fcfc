-- Games that the feed holds more often than the warehouse, or less often.
WITH $extracted_games, $loaded_games,
sides AS (
  SELECT year AS season_year, type AS season_type, home_team, away_team, week, hs AS home_score, aws AS away_score, round,
         1 AS feed, 0 AS stored FROM v
  UNION ALL
  SELECT s.year, s.type, h.name, a.name, week, home_score, away_score, round, 0, 1
  FROM games LEFT JOIN seasons s USING (season_id) LEFT JOIN teams h ON h.team_id = home_team_id
  LEFT JOIN teams a ON a.team_id = away_team_id
)
SELECT season_year, season_type, home_team, away_team, week, home_score, away_score, round,
       CAST(sum(feed) AS BIGINT) AS feed_games, CAST(sum(stored) AS BIGINT) AS stored_games
FROM sides GROUP BY ALL HAVING sum(feed) <> sum(stored)

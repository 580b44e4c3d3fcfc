-- Stored teams, and new club names of loadable games numbered after them.
WITH $extracted_games, $loaded_games,
fresh AS (
  SELECT home_team AS name FROM v UNION SELECT away_team FROM v
  EXCEPT SELECT name FROM teams
)
SELECT team_id, name FROM teams
UNION ALL
SELECT (SELECT coalesce(max(team_id), 0) FROM teams) + row_number() OVER (ORDER BY name), name FROM fresh

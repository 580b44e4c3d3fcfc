-- Unique-key values held by more than one stored row.
SELECT 'games' AS table_name, 'game_id' AS key_name, CAST(game_id AS VARCHAR) AS key_value, count(*) AS rows
  FROM games WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
UNION ALL SELECT 'teams', 'team_id', CAST(team_id AS VARCHAR), count(*) FROM teams
  WHERE team_id IS NOT NULL GROUP BY team_id HAVING count(*) > 1
UNION ALL SELECT 'teams', 'name', name, count(*) FROM teams WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'seasons', 'season_id', CAST(season_id AS VARCHAR), count(*) FROM seasons
  WHERE season_id IS NOT NULL GROUP BY season_id HAVING count(*) > 1
UNION ALL SELECT 'seasons', 'year_type', CAST(year AS VARCHAR) || '|' || type, count(*) FROM seasons
  WHERE year IS NOT NULL AND type IS NOT NULL GROUP BY year, type HAVING count(*) > 1

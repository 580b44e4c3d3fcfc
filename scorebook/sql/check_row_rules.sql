-- Stored rows breaking a not-null or allowed-value rule.
SELECT DISTINCT * FROM (
  SELECT 'seasons' AS table_name, season_id AS row_id, 'year' AS rule FROM seasons WHERE year IS NULL
  UNION ALL SELECT 'seasons', season_id, 'type' FROM seasons
   WHERE type IS NULL OR type NOT IN ('regular-season', 'post-season')
  UNION ALL SELECT 'teams', team_id, 'name' FROM teams WHERE name IS NULL
  UNION ALL SELECT 'games', game_id, 'season_id' FROM games WHERE season_id IS NULL
  UNION ALL SELECT 'games', game_id, 'home_team_id' FROM games WHERE home_team_id IS NULL
  UNION ALL SELECT 'games', game_id, 'away_team_id' FROM games WHERE away_team_id IS NULL
  UNION ALL SELECT 'games', game_id, 'round' FROM games WHERE round IS NULL OR round NOT IN
    ('Regular Season', 'Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl', 'Pro Bowl'))

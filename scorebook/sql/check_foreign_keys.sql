-- Games pointing to a season or team that does not exist.
SELECT DISTINCT game_id, column_name, value FROM (
  SELECT game_id, 'season_id' AS column_name, season_id AS value FROM games
   WHERE season_id IS NOT NULL AND season_id NOT IN (SELECT season_id FROM seasons)
  UNION ALL
  SELECT game_id, 'home_team_id', home_team_id FROM games
   WHERE home_team_id IS NOT NULL AND home_team_id NOT IN (SELECT team_id FROM teams)
  UNION ALL
  SELECT game_id, 'away_team_id', away_team_id FROM games
   WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM teams))

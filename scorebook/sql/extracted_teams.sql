-- Distinct raw club names of extracted games.
WITH $extracted_games
SELECT DISTINCT name FROM (SELECT home_team AS name FROM g UNION ALL SELECT away_team FROM g) WHERE name IS NOT NULL

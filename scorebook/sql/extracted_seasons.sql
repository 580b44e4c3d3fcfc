-- Distinct season year and type pairs of extracted games.
WITH $extracted_games
SELECT DISTINCT season_year AS year, season_type AS type FROM g

-- Extracted games per season year, type and round.
WITH $extracted_games
SELECT season_year, season_type, round_type, count(*) AS games FROM g GROUP BY ALL

-- Stored seasons, and new (year, type) pairs of loadable games numbered after them.
WITH $extracted_games, $loaded_games,
fresh AS (SELECT year, type FROM v EXCEPT SELECT year, type FROM seasons)
SELECT season_id, year, type FROM seasons
UNION ALL
SELECT (SELECT coalesce(max(season_id), 0) FROM seasons) + row_number() OVER (ORDER BY year, type), year, type FROM fresh

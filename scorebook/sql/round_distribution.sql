-- Stored games per season year and round.
SELECT s.year AS season_year, g.round, count(*) AS games
FROM games g LEFT JOIN seasons s ON s.season_id = g.season_id GROUP BY 1, 2

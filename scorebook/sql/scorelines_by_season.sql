-- Stored games per season year and scoreline.
SELECT s.year AS season_year, g.home_score, g.away_score, count(*) AS games
FROM games g JOIN seasons s ON s.season_id = g.season_id
WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL
GROUP BY s.year, g.home_score, g.away_score

-- Scorelines first seen in each season, and distinct scorelines seen so far.
WITH g AS (SELECT s.year AS season_year, g.home_score, g.away_score
           FROM games g JOIN seasons s ON s.season_id = g.season_id
           WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL),
firsts AS (SELECT min(season_year) AS season_year FROM g GROUP BY home_score, away_score),
years AS (SELECT DISTINCT season_year FROM g),
n AS (SELECT y.season_year, count(f.season_year) AS new_scorelines
      FROM years y LEFT JOIN firsts f ON f.season_year = y.season_year GROUP BY y.season_year)
SELECT season_year, new_scorelines,
       CAST(sum(new_scorelines) OVER (ORDER BY season_year) AS BIGINT) AS scorelines_to_date FROM n

-- Five most common scorelines of each season.
WITH f AS (SELECT s.year AS season_year, g.home_score, g.away_score, count(*) AS games
           FROM games g JOIN seasons s ON s.season_id = g.season_id
           WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL
           GROUP BY s.year, g.home_score, g.away_score),
r AS (SELECT *, row_number() OVER (PARTITION BY season_year ORDER BY games DESC, home_score, away_score) AS rank FROM f)
SELECT season_year, CAST(rank AS INTEGER) AS rank, home_score, away_score, games FROM r WHERE rank <= 5

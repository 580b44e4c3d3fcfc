-- First season and first game of every scoreline, with its total games.
WITH g AS (SELECT g.game_id, s.year AS season_year, g.home_score, g.away_score
           FROM games g JOIN seasons s ON s.season_id = g.season_id
           WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL),
f AS (SELECT home_score, away_score, min(season_year) AS first_season, count(*) AS games
      FROM g GROUP BY home_score, away_score)
SELECT f.home_score, f.away_score, f.first_season,
       (SELECT min(game_id) FROM g WHERE g.home_score = f.home_score AND g.away_score = f.away_score
          AND g.season_year = f.first_season) AS first_game_id, f.games
FROM f

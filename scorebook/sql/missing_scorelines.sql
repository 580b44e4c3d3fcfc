-- Pairs of scores that both occurred, never in one game, with the games to expect.
WITH scored AS (
    SELECT home_score, away_score FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
home AS (SELECT home_score, count(*) AS home_games FROM scored GROUP BY home_score),
away AS (SELECT away_score, count(*) AS away_games FROM scored GROUP BY away_score)
SELECT home_score, away_score, home_games, away_games,
       home_games::DOUBLE * away_games / (SELECT count(*) FROM scored) AS expected_games
FROM home CROSS JOIN away
WHERE NOT EXISTS (
    SELECT 1 FROM scored s WHERE s.home_score = home.home_score AND s.away_score = away.away_score
)

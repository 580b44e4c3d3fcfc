-- Games after merging doubled teams and seasons, leaving out rows that break a rule and repeats.
WITH season AS (
    SELECT season_id AS old_id, min(season_id) OVER (PARTITION BY year, type) AS new_id
    FROM seasons WHERE type IN ('regular-season', 'post-season')
),
team AS (
    SELECT team_id AS old_id, min(team_id) OVER (PARTITION BY name) AS new_id FROM teams
)
SELECT min(game_id) AS game_id, s.new_id AS season_id, h.new_id AS home_team_id, a.new_id AS away_team_id,
       home_score, away_score, date, week, round
FROM games g
JOIN season s ON s.old_id = g.season_id
JOIN team h ON h.old_id = g.home_team_id
JOIN team a ON a.old_id = g.away_team_id
WHERE round IN ('Regular Season', 'Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl',
                'Pro Bowl')
GROUP BY s.new_id, h.new_id, a.new_id, home_score, away_score, date, week, round

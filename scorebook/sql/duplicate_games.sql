-- Games stored more than once under different ids.
SELECT min(game_id) AS first_game_id, count(DISTINCT game_id) AS copies, season_id, home_team_id, away_team_id,
       home_score, away_score, date, week, round
FROM games GROUP BY ALL HAVING count(DISTINCT game_id) > 1

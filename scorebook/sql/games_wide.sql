-- Every stored game with season year and raw club names.
SELECT g.game_id, s.year AS season_year, h.name AS home_team, a.name AS away_team,
       g.home_score, g.away_score, g.week, g.round
FROM games g LEFT JOIN seasons s ON s.season_id = g.season_id
LEFT JOIN teams h ON h.team_id = g.home_team_id LEFT JOIN teams a ON a.team_id = g.away_team_id

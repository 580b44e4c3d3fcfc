-- Stored games whose scoreline was asked, with season year, raw names and a display line.
SELECT g.game_id, s.year AS season_year, h.name AS home_team, a.name AS away_team, g.home_score, g.away_score,
       format('{}: {} {} - {} {}', coalesce(CAST(s.year AS VARCHAR), 'None'), coalesce(h.name, 'None'),
              g.home_score, g.away_score, coalesce(a.name, 'None')) AS line
FROM games g
LEFT JOIN seasons s ON s.season_id = g.season_id
LEFT JOIN teams h ON h.team_id = g.home_team_id
LEFT JOIN teams a ON a.team_id = g.away_team_id
WHERE (g.home_score, g.away_score) IN (SELECT (home_score, away_score) FROM scoreline_requests)

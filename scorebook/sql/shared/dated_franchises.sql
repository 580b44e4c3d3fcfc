p AS (
  SELECT *, unnest(list_distinct([hf, af])) AS franchise
  FROM (SELECT m.*, coalesce(h.franchise, home_team) AS hf, coalesce(a.franchise, away_team) AS af
        FROM m LEFT JOIN team_aliases h ON h.name = home_team LEFT JOIN team_aliases a ON a.name = away_team)
)

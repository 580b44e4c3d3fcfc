-- Raw name of the smallest team id per franchise.
SELECT coalesce(a.franchise, t.name) AS franchise, arg_min(t.name, t.team_id) AS display_name
FROM teams t LEFT JOIN team_aliases a ON a.name = t.name GROUP BY 1

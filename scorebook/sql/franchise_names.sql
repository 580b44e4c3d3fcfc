-- Franchises of stored names with how many raw names map to each.
SELECT coalesce(a.franchise, t.name) AS franchise, count(DISTINCT t.name) AS raw_names
FROM teams t LEFT JOIN team_aliases a ON a.name = t.name GROUP BY 1

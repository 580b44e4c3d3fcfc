-- All names of one club, over any number of renames and spelling variants, under its present name.
WITH RECURSIVE names AS (
  SELECT name, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS spelled
  FROM (SELECT name FROM teams UNION SELECT name FROM team_aliases UNION SELECT franchise FROM team_aliases)
), links AS (
  SELECT name AS a, franchise AS b FROM team_aliases UNION SELECT franchise, name FROM team_aliases
  UNION SELECT x.name, y.name FROM names x JOIN names y USING (spelled) WHERE spelled <> '' OR x.name = y.name
), reached AS (
  SELECT name AS a, name AS b FROM names UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), present AS (SELECT franchise AS name FROM team_aliases EXCEPT SELECT name FROM team_aliases)
SELECT a AS name, coalesce(min(b) FILTER (WHERE b IN (SELECT name FROM present)), min(b)) AS club, count(*) AS names
FROM reached GROUP BY a

-- Stored names equal to an alias text only after folding case and non-alphanumerics.
WITH alias_text AS (SELECT name AS t FROM team_aliases UNION SELECT franchise FROM team_aliases)
SELECT DISTINCT n.name, a.t AS alias_text
FROM teams n JOIN alias_text a
  ON regexp_replace(lower(n.name), '[^\p{L}\p{N}]', '', 'g') = regexp_replace(lower(a.t), '[^\p{L}\p{N}]', '', 'g')
WHERE n.name <> a.t

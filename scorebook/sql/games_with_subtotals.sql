-- Stored games by season year, season type and round, with every subtotal.
SELECT s.year AS season_year, s.type AS season_type, round, grouping(s.year) = 1 AS all_years, grouping(s.type) = 1 AS all_types,
       grouping(round) = 1 AS all_rounds, count(*) AS games
FROM games LEFT JOIN seasons s USING (season_id) GROUP BY CUBE (s.year, s.type, round)

-- Season with most Regular Season wins per franchise, earliest on a tie.
WITH fm AS (SELECT t.team_id, t.name AS raw_name, coalesce(a.franchise, t.name) AS franchise
            FROM teams t LEFT JOIN team_aliases a ON a.name = t.name),
sided AS (SELECT g.*, s.year AS season_year, h.franchise AS hf, w.franchise AS af
          FROM games g LEFT JOIN seasons s ON s.season_id = g.season_id
          LEFT JOIN fm h ON h.team_id = g.home_team_id LEFT JOIN fm w ON w.team_id = g.away_team_id),
log AS (SELECT game_id, franchise, season_year, round,
               CASE WHEN (franchise = hf AND home_score > away_score) OR (franchise = af AND away_score > home_score)
                    THEN 1 ELSE 0 END AS win
        FROM (SELECT *, UNNEST(list_distinct(list_filter([hf, af], lambda x: x IS NOT NULL))) AS franchise FROM sided)), rw AS (SELECT franchise, season_year, sum(win) AS wins FROM log
             WHERE round = 'Regular Season' AND season_year IS NOT NULL GROUP BY franchise, season_year),
best AS (SELECT franchise, season_year, wins,
                row_number() OVER (PARTITION BY franchise ORDER BY wins DESC, season_year) AS r FROM rw)
SELECT f.franchise, b.season_year AS best_season, CAST(b.wins AS BIGINT) AS best_season_wins
FROM (SELECT DISTINCT franchise FROM log) f LEFT JOIN best b ON b.franchise = f.franchise AND b.r = 1

-- One row per stored game and distinct franchise taking part, with a win flag.
WITH fm AS (SELECT t.team_id, t.name AS raw_name, coalesce(a.franchise, t.name) AS franchise
            FROM teams t LEFT JOIN team_aliases a ON a.name = t.name),
sided AS (SELECT g.*, s.year AS season_year, h.franchise AS hf, w.franchise AS af
          FROM games g LEFT JOIN seasons s ON s.season_id = g.season_id
          LEFT JOIN fm h ON h.team_id = g.home_team_id LEFT JOIN fm w ON w.team_id = g.away_team_id),
log AS (SELECT game_id, franchise, season_year, round,
               CASE WHEN (franchise = hf AND home_score > away_score) OR (franchise = af AND away_score > home_score)
                    THEN 1 ELSE 0 END AS win
        FROM (SELECT *, UNNEST(list_distinct(list_filter([hf, af], lambda x: x IS NOT NULL))) AS franchise FROM sided))
SELECT game_id, franchise, season_year, round, CAST(win AS INTEGER) AS win FROM log

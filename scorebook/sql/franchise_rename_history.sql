-- Raw names each franchise played under, with first and last season and games.
WITH fm AS (SELECT t.team_id, t.name AS raw_name, coalesce(a.franchise, t.name) AS franchise
            FROM teams t LEFT JOIN team_aliases a ON a.name = t.name),
sided AS (SELECT g.game_id, s.year AS season_year, h.franchise AS hf, h.raw_name AS hr, w.franchise AS af, w.raw_name AS ar
          FROM games g JOIN seasons s ON s.season_id = g.season_id
          LEFT JOIN fm h ON h.team_id = g.home_team_id LEFT JOIN fm w ON w.team_id = g.away_team_id),
per_row AS (SELECT season_year, UNNEST(list_distinct(list_filter([{'f': hf, 'r': hr}, {'f': af, 'r': ar}],
                                                                   lambda x: x.r IS NOT NULL))) AS s FROM sided)
SELECT s.f AS franchise, s.r AS raw_name, min(season_year) AS first_season, max(season_year) AS last_season,
       count(*) AS games
FROM per_row GROUP BY 1, 2

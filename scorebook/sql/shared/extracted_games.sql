bad AS (SELECT page_year FROM page_status WHERE status_code IS NULL OR status_code <> 200),
req AS (SELECT CAST(range AS INTEGER) AS y FROM range(1946, 2025)),
f AS (
  SELECT event_id, landed_at, date, page_year, event_pos, season.year AS season_year, season.slug AS season_type, week.number AS week,
         competitions[1].competitors[1].team.displayName AS home_team,
         competitions[1].competitors[2].team.displayName AS away_team,
         competitions[1].competitors[1].score AS home_score,
         competitions[1].competitors[2].score AS away_score,
         list_filter(list_transform(competitions[1].notes, lambda n:
             CASE WHEN n.type = 'event' AND n.headline IS NOT NULL THEN
               CASE WHEN contains(lower(n.headline), 'super bowl') THEN 'Super Bowl'
                    WHEN contains(lower(n.headline), 'conference championship') THEN 'Conference Championship'
               END END), lambda x: x IS NOT NULL)[-1] AS label
  FROM scoreboard_events
), k AS (
  SELECT f.*, r.y FROM f JOIN req r ON f.season_year = CAST(r.y AS VARCHAR) AND f.page_year IN (r.y, r.y + 1)
  WHERE f.season_type IN ('regular-season', 'post-season')
    AND f.page_year NOT IN (SELECT page_year FROM bad) AND r.y NOT IN (SELECT page_year FROM bad)
), g AS (
SELECT season_year, season_type, home_team, away_team, home_score, away_score, week,
       CASE WHEN season_type = 'regular-season' THEN coalesce(label, 'Regular Season')
            WHEN week = 1 THEN coalesce(label, 'Wild Card Round')
            WHEN week = 2 THEN coalesce(label, 'Divisional Round')
            WHEN week = 3 THEN coalesce(label, 'Championship Round')
            WHEN week IN (4, 5) THEN 'Super Bowl'
            ELSE coalesce(label, 'Regular Season') END AS round_type,
       page_year, event_pos, event_id, landed_at, date
FROM k
WHERE NOT coalesce(season_type = 'post-season' AND ((week = 4 AND y >= 2009) OR (week = 5 AND y <= 2008)), false)
)

bad AS (SELECT page_year FROM page_status WHERE status_code IS NULL OR status_code <> 200),
req AS (SELECT CAST(range AS INTEGER) AS season_year FROM range(2022, 2025) WHERE range NOT IN (SELECT page_year FROM bad)),
s AS (
  SELECT req.season_year, e.season.slug AS slug, e.week.number AS week, page_year, event_pos,
         concat(coalesce(competitions[1].competitors[1].team.displayName, 'None'), ' ',
                coalesce(competitions[1].competitors[1].score, 'None'), ' - ',
                coalesce(competitions[1].competitors[2].score, 'None'), ' ',
                coalesce(competitions[1].competitors[2].team.displayName, 'None')) AS line
  FROM scoreboard_events e JOIN req
    ON e.season.year = CAST(req.season_year AS VARCHAR) AND page_year IN (req.season_year, req.season_year + 1)
  WHERE e.season.slug IN ('regular-season', 'post-season') AND page_year NOT IN (SELECT page_year FROM bad)
)

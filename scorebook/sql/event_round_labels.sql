-- Headline label (last matching event note) and round of each counted event.
WITH e AS (
  SELECT page_year, event_pos, CAST(season.year AS INTEGER) AS season_year, season.slug AS season_type,
         week.number AS week,
         list_filter(list_transform(competitions[1].notes, lambda n:
             CASE WHEN n.type = 'event' AND n.headline IS NOT NULL THEN
               CASE WHEN contains(lower(n.headline), 'super bowl') THEN 'Super Bowl'
                    WHEN contains(lower(n.headline), 'conference championship') THEN 'Conference Championship'
               END END), lambda x: x IS NOT NULL)[-1] AS headline_label
  FROM scoreboard_events
  WHERE season.slug IN ('regular-season', 'post-season') AND regexp_full_match(season.year, '[0-9]+')
), d AS (
  SELECT *, coalesce(season_type = 'post-season'
                     AND ((week = 4 AND season_year >= 2009) OR (week = 5 AND season_year <= 2008)), false) AS dropped
  FROM e
)
SELECT page_year, event_pos, season_year, season_type, week, headline_label,
       CASE WHEN dropped THEN NULL
            WHEN season_type = 'regular-season' THEN coalesce(headline_label, 'Regular Season')
            WHEN week = 1 THEN coalesce(headline_label, 'Wild Card Round')
            WHEN week = 2 THEN coalesce(headline_label, 'Divisional Round')
            WHEN week = 3 THEN coalesce(headline_label, 'Championship Round')
            WHEN week IN (4, 5) THEN 'Super Bowl'
            ELSE coalesce(headline_label, 'Regular Season') END AS round_type,
       dropped
FROM d

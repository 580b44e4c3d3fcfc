v AS (
  SELECT CAST(season_year AS INTEGER) AS year, season_type AS type, home_team, away_team,
         TRY_CAST(trim(home_score, ' ') AS INTEGER) AS hs, TRY_CAST(trim(away_score, ' ') AS INTEGER) AS aws,
         week, round_type AS round, event_id, landed_at, date
  FROM g
  WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    AND (home_score IS NULL OR (regexp_full_match(trim(home_score, ' '), '[0-9]+') AND TRY_CAST(trim(home_score, ' ') AS INTEGER) IS NOT NULL))
    AND (away_score IS NULL OR (regexp_full_match(trim(away_score, ' '), '[0-9]+') AND TRY_CAST(trim(away_score, ' ') AS INTEGER) IS NOT NULL))
    AND round_type IN ('Regular Season', 'Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl', 'Pro Bowl')
)

-- Extracted rows breaking a load rule, one row per broken rule.
WITH $extracted_games, checks AS (
  SELECT page_year, event_pos, UNNEST([
    {'rule': 'season_year', 'bad': season_year IS NULL OR NOT regexp_full_match(season_year, '[0-9]+'), 'value': season_year},
    {'rule': 'season_type', 'bad': coalesce(season_type NOT IN ('regular-season', 'post-season'), true), 'value': season_type},
    {'rule': 'home_team', 'bad': home_team IS NULL, 'value': home_team},
    {'rule': 'away_team', 'bad': away_team IS NULL, 'value': away_team},
    {'rule': 'home_score', 'bad': home_score IS NOT NULL AND NOT (regexp_full_match(trim(home_score, ' '), '[0-9]+') AND TRY_CAST(trim(home_score, ' ') AS INTEGER) IS NOT NULL), 'value': home_score},
    {'rule': 'away_score', 'bad': away_score IS NOT NULL AND NOT (regexp_full_match(trim(away_score, ' '), '[0-9]+') AND TRY_CAST(trim(away_score, ' ') AS INTEGER) IS NOT NULL), 'value': away_score},
    {'rule': 'round', 'bad': coalesce(round_type NOT IN ('Regular Season', 'Wild Card Round', 'Divisional Round',
        'Championship Round', 'Super Bowl', 'Pro Bowl'), true), 'value': round_type}
  ]) AS c FROM g
)
SELECT page_year, event_pos, c.rule AS rule, c.value AS value FROM checks WHERE c.bad

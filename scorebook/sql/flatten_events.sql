-- Every landed event as a typed row; absent parts give NULL (DuckDB lists are 1-based).
SELECT event_id, page_year, event_pos,
       season.year AS season_year, season.slug AS slug, week.number AS week,
       competitions[1].competitors[1].team.displayName AS home_team,
       competitions[1].competitors[2].team.displayName AS away_team,
       competitions[1].competitors[1].score AS home_score,
       competitions[1].competitors[2].score AS away_score
FROM scoreboard_events

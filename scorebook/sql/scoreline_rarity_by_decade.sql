-- Every scoreline seen by the end of each decade: its games in it and the seasons since it was last seen.
WITH scored AS (
    SELECT year AS season_year, CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, home_score, away_score
    FROM games JOIN seasons USING (season_id)
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
),
decades AS (SELECT decade, max(season_year) AS latest FROM scored GROUP BY decade)
SELECT d.decade, s.home_score, s.away_score,
       count(*) FILTER (WHERE s.decade = d.decade) AS games,
       max(s.season_year) AS last_season,
       d.latest - max(s.season_year) AS seasons_since
FROM decades d JOIN scored s ON s.decade <= d.decade
GROUP BY d.decade, d.latest, s.home_score, s.away_score

names AS (
  SELECT unnest(['Wild Card Round', 'Divisional Round', 'Championship Round', 'Super Bowl', 'Pro Bowl']) AS bucket,
         unnest([1, 2, 3, 4, 5]) AS place
), b AS (
  SELECT season_year, 'Regular Season' AS section, coalesce(CAST(week AS VARCHAR), 'Unknown Week') AS bucket,
         dense_rank() OVER (PARTITION BY season_year ORDER BY week NULLS LAST) AS place, page_year, event_pos, line
  FROM p WHERE slug = 'regular-season'
  UNION ALL
  SELECT season_year, 'Playoffs', bucket, place, page_year, event_pos, line
  FROM p JOIN names USING (place) WHERE slug = 'post-season'
)
SELECT season_year, section, bucket, CAST(place AS INTEGER) AS bucket_order,
       CAST(row_number() OVER (PARTITION BY season_year, section, bucket ORDER BY page_year, event_pos) AS INTEGER) AS pos, line
FROM b
UNION ALL
SELECT season_year, 'Playoffs', bucket, place, NULL, NULL FROM req CROSS JOIN names
WHERE (season_year, bucket) NOT IN (SELECT (season_year, bucket) FROM b WHERE section = 'Playoffs')

d AS (
  SELECT *, try_strptime(date, '%Y-%m-%dT%H:%MZ') AT TIME ZONE 'UTC' AS kickoff
  FROM v WHERE date IS NULL OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
                                AND try_strptime(date, '%Y-%m-%dT%H:%MZ') IS NOT NULL)
)

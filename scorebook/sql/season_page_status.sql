-- Requested seasons 1946-2024 as complete, partial or missing.
WITH req AS (SELECT CAST(range AS INTEGER) AS season_year FROM range(1946, 2025))
SELECT r.season_year,
       CASE WHEN p1.status_code IS NOT NULL AND p1.status_code <> 200 THEN 'missing'
            WHEN p2.status_code IS NOT NULL AND p2.status_code <> 200 THEN 'partial'
            ELSE 'complete' END AS status,
       p1.status_code AS page_code, p2.status_code AS next_page_code
FROM req r LEFT JOIN page_status p1 ON p1.page_year = r.season_year
           LEFT JOIN page_status p2 ON p2.page_year = r.season_year + 1

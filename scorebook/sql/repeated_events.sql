-- Events landed more than once, with row and page counts and whether all copies are equal.
SELECT event_id, count(*) AS landed_rows, count(DISTINCT page_year) AS pages,
       count(DISTINCT (page_year, event_pos, landed_at, name, date, season, week, competitions)) = 1 AS identical
FROM scoreboard_events GROUP BY event_id HAVING count(*) > 1

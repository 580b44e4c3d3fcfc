-- Each asked scoreline with how often it happened.
SELECT r.request_id, r.home_score, r.away_score, count(g.home_score) AS occurrences,
       count(g.home_score) = 0 AS never_happened
FROM scoreline_requests r LEFT JOIN games g ON g.home_score = r.home_score AND g.away_score = r.away_score
GROUP BY r.request_id, r.home_score, r.away_score

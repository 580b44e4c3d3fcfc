-- Stored games per ordered scoreline; null scores left out.
SELECT home_score, away_score, count(*) AS games FROM games
WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY home_score, away_score

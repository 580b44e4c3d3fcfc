-- Five most common scorelines, ties by home then away score.
WITH f AS (SELECT home_score, away_score, count(*) AS games FROM games
           WHERE home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY home_score, away_score)
SELECT CAST(row_number() OVER (ORDER BY games DESC, home_score, away_score) AS INTEGER) AS rank,
       home_score, away_score, games, format('{} - {}: {} occurrences', home_score, away_score, games) AS label
FROM f ORDER BY games DESC, home_score, away_score LIMIT 5

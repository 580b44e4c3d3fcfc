-- Top five scorelines straight from the feed, over rows that pass the load rules.
WITH $extracted_games, $loaded_games, freq AS (SELECT hs, aws, count(*) AS games FROM v WHERE hs IS NOT NULL AND aws IS NOT NULL GROUP BY hs, aws)
SELECT CAST(row_number() OVER (ORDER BY games DESC, hs, aws) AS INTEGER) AS rank, hs AS home_score, aws AS away_score, games,
       format('{} - {}: {} occurrences', hs, aws, games) AS label
FROM freq ORDER BY games DESC, hs, aws LIMIT 5

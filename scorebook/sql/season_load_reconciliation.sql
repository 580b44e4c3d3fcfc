-- Loadable games of the feed against stored games, per season year and type.
WITH $extracted_games, $loaded_games,
feed AS (SELECT year, type, count(*) AS n FROM v GROUP BY year, type),
stored AS (SELECT year, type, count(*) AS n FROM games JOIN seasons USING (season_id)
           WHERE year IS NOT NULL AND type IS NOT NULL GROUP BY year, type)
SELECT year, type, coalesce(feed.n, 0) AS feed_games, coalesce(stored.n, 0) AS stored_games,
       coalesce(stored.n, 0) - coalesce(feed.n, 0) AS difference
FROM feed FULL JOIN stored USING (year, type)

-- Games removed with the seasons of 1946-1949.
SELECT game_id, season_id FROM games
WHERE season_id IN (SELECT season_id FROM seasons WHERE year BETWEEN 1946 AND 1949)

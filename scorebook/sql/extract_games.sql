-- Extracted games of seasons 1946-2024: season Y reads good page Y, and page Y+1 when good too.
WITH $extracted_games
SELECT * EXCLUDE (event_id, landed_at, date) FROM g

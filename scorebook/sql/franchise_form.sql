-- Wins in the last ten games of each franchise, at every game it played.
WITH $extracted_games, $loaded_games, $dated_games,
m AS (SELECT DISTINCT kickoff, home_team, away_team, hs, aws FROM d
      WHERE kickoff IS NOT NULL AND hs IS NOT NULL AND aws IS NOT NULL),
$dated_franchises,
w AS (SELECT *, CASE WHEN (franchise = hf AND hs > aws) OR (franchise = af AND aws > hs) THEN 1 ELSE 0 END AS win FROM p)
SELECT franchise, row_number() OVER o AS game_no, kickoff, home_team, away_team, CAST(win AS INTEGER) AS win,
       count(*) OVER (o ROWS 9 PRECEDING) AS last_games, CAST(sum(win) OVER (o ROWS 9 PRECEDING) AS BIGINT) AS last_wins
FROM w WINDOW o AS (PARTITION BY franchise ORDER BY kickoff, home_team, away_team, hs, aws)

-- Games of a franchise that another of its games is less than 72 hours away from.
WITH $extracted_games, $loaded_games, $dated_games,
m AS (SELECT DISTINCT kickoff, home_team, away_team FROM d WHERE kickoff IS NOT NULL),
$dated_franchises
SELECT a.franchise, a.kickoff, a.home_team, a.away_team, count(*) AS conflicts,
       arg_min(b.kickoff, row(abs(epoch(a.kickoff) - epoch(b.kickoff)), epoch(b.kickoff))) AS nearest_kickoff
FROM p a JOIN p b ON a.franchise = b.franchise AND abs(epoch(a.kickoff) - epoch(b.kickoff)) < 72 * 3600
 AND (a.kickoff, a.home_team, a.away_team) <> (b.kickoff, b.home_team, b.away_team)
GROUP BY ALL

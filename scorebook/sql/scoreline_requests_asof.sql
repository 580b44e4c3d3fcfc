-- Each request with the games of its scoreline that had landed by then, and the latest of them.
WITH $extracted_games, $loaded_games, $dated_games
SELECT request_id, r.home_score, r.away_score, asked_at, count(event_id) > 0 AS happened, count(DISTINCT event_id) AS games,
       max_by(kickoff, row(coalesce(epoch(kickoff), -1e18), home_team, away_team)) AS last_kickoff,
       max_by(home_team, row(coalesce(epoch(kickoff), -1e18), home_team, away_team)) AS home_team,
       max_by(away_team, row(coalesce(epoch(kickoff), -1e18), home_team, away_team)) AS away_team
FROM scoreline_requests r
LEFT JOIN d ON d.hs = r.home_score AND d.aws = r.away_score AND d.landed_at <= r.asked_at
GROUP BY ALL

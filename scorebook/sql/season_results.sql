-- Result lines of seasons 2022-2024 by week or playoff bucket, in feed order.
WITH $season_lines, p AS (SELECT *, week AS place FROM s),
$season_listing

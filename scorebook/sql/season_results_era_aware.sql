-- Result lines of seasons 2022-2024, with the all-star game in post-season week 4 and the final in week 5.
WITH $season_lines, p AS (SELECT *, CASE week WHEN 4 THEN 5 WHEN 5 THEN 4 ELSE week END AS place FROM s),
$season_listing

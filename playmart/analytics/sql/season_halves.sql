-- Each team-season's two halves, for every split week from 3 to 15.
-- uses: regular_team_games
SELECT
    split_week, team, season,
    count(*) FILTER (is_early) AS early_games,
    count(*) FILTER (NOT is_early) AS late_games,
    sum(total_epa) FILTER (is_early) / sum(plays) FILTER (is_early) AS x,
    sum(total_epa) FILTER (NOT is_early) / sum(plays) FILTER (NOT is_early) AS y,
    least(early_games, late_games) >= 3 AND x + y IS NOT NULL AS in_fit
FROM (
    SELECT *, week <= split_week AS is_early
    FROM (SELECT *, unnest(range(3, 16))::INT AS split_week FROM regular_team_games)
)
GROUP BY split_week, team, season

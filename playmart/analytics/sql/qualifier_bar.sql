-- Each season's attempt threshold.
-- uses: season_list, qb_efficiency
SELECT
    season,
    min(team_games) AS min_games,
    max(team_games) AS max_games,
    14 * min_games AS min_attempts,
    14 * max_games AS max_attempts,
    if(
        min_games IS NULL,
        'no qualifying passers yet',
        concat_ws('-', min_attempts, nullif(max_attempts, min_attempts)) || ' attempts through '
            || concat_ws('-', min_games, nullif(max_games, min_games)) || ' games'
    ) AS label
FROM season_list LEFT JOIN qb_efficiency USING (season)
GROUP BY season

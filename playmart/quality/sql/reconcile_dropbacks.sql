-- Regular passers' dropbacks against their official attempts plus sacks.
-- uses: fct_player_game
SELECT
    season, player_id, mart_dropbacks, official_attempts, official_sacks,
    official_attempts + official_sacks AS official_dropbacks,
    mart_dropbacks - official_dropbacks AS difference,
    coalesce(difference = 0, false) AS agrees
FROM (SELECT season, player_id, sum(pass_attempts) AS mart_dropbacks FROM fct_player_game GROUP BY ALL)
LEFT JOIN (
    SELECT season, player_id, sum(attempts)::BIGINT AS official_attempts, sum(sacks_suffered)::BIGINT AS official_sacks
    FROM player_stats GROUP BY ALL
) USING (season, player_id)
WHERE mart_dropbacks >= 200

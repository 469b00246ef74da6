-- Two roll-ups of per-game CPOE against the mean over the plays themselves.
-- uses: counted_plays, fct_player_game
WITH games AS (SELECT * FROM fct_player_game WHERE season_type = 'REG')
SELECT
    season, player_id, dropbacks, play_cpoe, reweighted_cpoe, plain_cpoe,
    if(abs(reweighted_cpoe - play_cpoe) < 1e-9, 0, abs(reweighted_cpoe - play_cpoe)) AS reweighted_error,
    if(abs(plain_cpoe - play_cpoe) < 1e-9, 0, abs(plain_cpoe - play_cpoe)) AS plain_error
FROM (
    SELECT
        season, player_id, sum(pass_attempts) AS dropbacks,
        sum(cpoe * pass_attempts) / dropbacks AS reweighted_cpoe, avg(cpoe) AS plain_cpoe
    FROM games GROUP BY season, player_id
)
JOIN (
    SELECT g.season, g.player_id, avg(p.cpoe) AS play_cpoe
    FROM games g JOIN counted_plays p ON p.game_id = g.game_id AND p.passer_player_id = g.player_id
    GROUP BY ALL
) USING (season, player_id)
WHERE dropbacks > 0 AND plain_cpoe IS NOT NULL

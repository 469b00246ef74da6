-- Counting figures on which the player-game fact and the box scores differ.
-- uses: fct_player_game
WITH mart AS (
    UNPIVOT (
        SELECT player_id, game_id, coalesce(COLUMNS(* EXCLUDE (player_id, game_id)), 0)::DOUBLE AS "\0"
        FROM (
            SELECT
                player_id, game_id, completions, passing_yards, passing_tds, carries, rushing_yards, rushing_tds,
                targets, receptions, receiving_yards, receiving_tds, pass_attempts AS dropbacks, sacks, interceptions
            FROM fct_player_game
        )
    ) ON COLUMNS(* EXCLUDE (player_id, game_id)) INTO NAME stat VALUE amount
), official AS (
    UNPIVOT (
        SELECT player_id, game_id, coalesce(sum(COLUMNS(* EXCLUDE (player_id, game_id))), 0)::DOUBLE AS "\0"
        FROM (
            SELECT
                player_id, game_id, completions, passing_yards, passing_tds, carries, rushing_yards, rushing_tds,
                targets, receptions, receiving_yards, receiving_tds,
                coalesce(attempts, 0) + coalesce(sacks_suffered, 0) AS dropbacks,
                sacks_suffered AS sacks, passing_interceptions AS interceptions
            FROM player_stats
            WHERE player_id IS NOT NULL AND game_id IS NOT NULL
        )
        GROUP BY player_id, game_id
    ) ON COLUMNS(* EXCLUDE (player_id, game_id)) INTO NAME stat VALUE amount
)
SELECT
    player_id, game_id, stat, coalesce(mart.amount, 0) AS mart_value, coalesce(official.amount, 0) AS official_value,
    CASE WHEN mart.amount IS NULL THEN 'official' WHEN official.amount IS NULL THEN 'mart' ELSE 'both' END AS found_in
FROM mart FULL JOIN official USING (player_id, game_id, stat)
WHERE mart_value <> official_value

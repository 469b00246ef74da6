-- Fact figures beyond their limits.
-- uses: fct_player_game, fct_team_game
WITH figures(model, entity_id, game_id, column_name, found, low, high) AS (
    SELECT 'fct_player_game', player_id, game_id, 'passing_success_rate', passing_success_rate, 0, 1
    FROM fct_player_game
    UNION ALL
    SELECT 'fct_player_game', player_id, game_id, 'rushing_success_rate', rushing_success_rate, 0, 1
    FROM fct_player_game
    UNION ALL
    SELECT 'fct_player_game', player_id, game_id, 'receiving_success_rate', receiving_success_rate, 0, 1
    FROM fct_player_game
    UNION ALL
    SELECT 'fct_player_game', player_id, game_id, 'completions', completions, NULL, pass_attempts
    FROM fct_player_game
    UNION ALL
    SELECT 'fct_player_game', player_id, game_id, 'receptions', receptions, NULL, targets
    FROM fct_player_game
    UNION ALL
    SELECT 'fct_team_game', team, game_id, 'success_rate', success_rate, 0, 1
    FROM fct_team_game
)
SELECT model, entity_id, game_id, column_name, found, if(found < low, low, high)::DOUBLE AS bound
FROM figures
WHERE found < low OR found > high

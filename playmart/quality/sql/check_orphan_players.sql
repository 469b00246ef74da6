-- Player-games of players who are on no roster.
-- uses: fct_player_game
SELECT player_id, game_id, player_name, season, team
FROM fct_player_game
WHERE NOT EXISTS (SELECT 1 FROM rosters WHERE gsis_id = player_id)

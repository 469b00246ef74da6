-- Regular-season rows of the player-game fact.
-- uses: fct_player_game
SELECT * FROM fct_player_game WHERE season_type = 'REG'

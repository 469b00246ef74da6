-- The team codes of both facts.
-- uses: fct_player_game, fct_team_game
SELECT team FROM fct_player_game WHERE team IS NOT NULL
UNION
SELECT team FROM fct_team_game WHERE team IS NOT NULL

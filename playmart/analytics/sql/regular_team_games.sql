-- Regular-season rows of the team-game fact.
-- uses: fct_team_game
SELECT * FROM fct_team_game WHERE season_type = 'REG'

-- Seasons, newest first.
-- uses: fct_team_game
SELECT season, row_number() OVER (ORDER BY season DESC)::INT AS list_position, list_position = 1 AS is_default
FROM fct_team_game
GROUP BY season

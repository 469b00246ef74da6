-- Runs of a player's consecutive games for one team.
-- uses: fct_player_game
WITH games AS (
    SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY player_id ORDER BY season, week, game_id) AS moved
    FROM fct_player_game WHERE team IS NOT NULL AND week IS NOT NULL
)
SELECT
    player_id, stint_number, team,
    min([season, week])[1] AS from_season, min([season, week])[2] AS from_week,
    max([season, week])[1] AS to_season, max([season, week])[2] AS to_week,
    count(*) AS games, stint_number = max(stint_number) OVER (PARTITION BY player_id) AS is_latest
FROM (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY player_id ORDER BY season, week, game_id))::INT AS stint_number
    FROM games
)
GROUP BY player_id, stint_number, team

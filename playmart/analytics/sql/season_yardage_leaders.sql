-- Each season's top ten by yards in each role.
-- uses: regular_player_games
SELECT
    season, category, player_id, player_name, yards,
    rank() OVER (PARTITION BY season, category ORDER BY yards DESC)::INT AS season_rank
FROM (
    UNPIVOT (
        SELECT
            season, player_id, max(player_name) AS player_name,
            sum(passing_yards) AS "passing", sum(rushing_yards) AS rushing, sum(receiving_yards) AS receiving
        FROM regular_player_games GROUP BY season, player_id
    ) ON "passing", rushing, receiving INTO NAME category VALUE yards
)
QUALIFY season_rank <= 10
